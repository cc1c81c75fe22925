"""Incremental secret scanning across all file versions, with a ledger that avoids rescanning the same content.

Texts are identified by content hash, regardless of path or version. The ledger has one entry per scanned blob and rule
version, along with its findings. It stores only their offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabspark import storage
from tabspark.functions.sql import quote
from tabspark.llm.batches import make_arrow_udf
from tabspark.llm.columns import (
    content_hash,
    join_by_content_hash,
    unnest_columns,
    nest_columns,
    clean_text,
)
from tabspark.llm.spans import SPAN_FIELDS, Rule, replace_spans
from tabspark.operators.columns import unique_column_name

SECRET_PLACEHOLDER = "[SECRET]"

# If a pattern has a group named "secret", redaction starts at that group and preserves the prefix before it.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["secret"]) >= 6,
        sign=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]""",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", sign="AKIA"),
    Rule("hex", "[0-9a-f]{24,}", sign="[0-9a-f]{24}"),
)
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        sign="PRIVATE KEY-----",
    ),
    Rule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        sign=r"\.eyJ",
    ),
    Rule(
        "service_token",
        r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,})",
        sign="gh._|xox.-",
    ),
    Rule(
        "url_password",
        r"://[^\s/:@]++:(?P<secret>[^\s/@]{3,}+)(?=@)",
        sign=r"://[^\s/:@]+:[^\s/@]+@",
    ),
)

_FINDINGS_TYPE = pa.list_(pa.struct([*SPAN_FIELDS, ("secret_start", pa.int32())]))
_SCANS_TYPE = pa.list_(pa.struct([("rule", pa.string()), ("findings", _FINDINGS_TYPE)]))
_LEDGER_SCHEMA = from_arrow_schema(
    pa.schema([("address", pa.binary()), *_SCANS_TYPE.value_type])
)


def rule_version(rule: Rule) -> str:
    """Return the rule's identifier in the ledger, which changes whenever its pattern or version does."""
    return f"{rule.kind}/{rule.version}/{hashlib.sha256(rule.pattern.encode()).hexdigest()[:12]}"


class SecretLedger:
    """An append-only ledger of scan results, stored in ``folder`` or in a new path in the cluster's shared directory.

    Each update writes a separate Parquet table, which becomes visible only once it is complete. An interrupted update
    therefore leaves the ledger unchanged, and concurrent updates at worst scan the same blob twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    ) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else storage.new_checkpoint_path(spark, "secret_ledger")
        )
        self.rules = {rule_version(rule): rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return the blob ``address``, ``rule`` version and ``findings`` of every scan, including retired rules."""
        paths = [
            f"{self.folder}/{name}"
            for name in storage.list_names(self.spark, self.folder)
        ]
        complete_paths = [
            path for path in paths if storage.is_complete(self.spark, path)
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*complete_paths)

    def update(
        self, versions: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> None:
        """Scan each blob with the rules not yet applied to it, and append the results to the ledger.

        Pending rules are determined from the content hash alone. One representative row per pending blob is then
        selected by ``key``, such as a path, so that a heavily duplicated text causes neither partition skew nor
        repeated scans. If that key has the same blob in several rows, such as a file unchanged across commits, those
        rows are deduplicated first.
        """
        hashed_df = versions.select(
            content_hash(clean_text(text)).alias("address"),
            xxhash64(quote(key)).alias("holder"),
            clean_text(text).alias("text"),
        )
        rule_ids = array(*map(lit, self.rules))
        seen_rules_df = (
            self._current().groupBy("address").agg(collect_set("rule").alias("seen"))
        )
        blob_keys_df = hashed_df.groupBy("address", "holder").agg(
            (count("*") > 1).alias("repeated")
        )
        selected_df = blob_keys_df.groupBy("address").agg(
            F.min("holder").alias("holder"),
            min_by("repeated", "holder").alias("repeated"),
        )
        is_pending = transform(
            rule_ids,
            lambda rule_id: ~coalesce(array_contains("seen", rule_id), lit(False)),
        )
        blobs_df = selected_df.join(seen_rules_df, "address", "left").select(
            *selected_df.columns, is_pending.alias("due")
        )
        pending_df = storage.pin_columnar(blobs_df.where(array_max("due")))
        has_duplicates = pending_df.agg(F.max("repeated")).first()[0]
        if has_duplicates is None:
            return
        texts_df = hashed_df.join(
            pending_df.where("NOT repeated"), ["address", "holder"]
        )
        if has_duplicates:
            duplicates_df = hashed_df.join(
                pending_df.where("repeated"), ["address", "holder"]
            )
            texts_df = texts_df.unionByName(duplicates_df.dropDuplicates(["address"]))
        scan_udf = make_arrow_udf(
            self.spark, partial(_scan_texts, self.rules), _SCANS_TYPE
        )
        scanned_df = texts_df.select("address", scan_udf("text", "due").alias("scans"))
        scanned_df.select("address", inline("scans")).write.parquet(
            f"{self.folder}/scan-{uuid.uuid4().hex}"
        )

    def scan(
        self, versions: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Update the ledger and add a ``findings`` column to every row, sorted by start offset and then rule order.

        Each finding has a kind, start and end, plus ``secret_start``, the offset of the secret itself. Findings from
        different rules may overlap. Null and empty texts have no findings, and long texts are not truncated. Keys may
        be null or duplicated: rows with identical text always get identical findings. Empty input leaves the ledger
        unchanged. An existing ``findings`` column is overwritten.
        """
        self.update(versions, key, text)
        rule_position = array_position(array(*map(lit, self.rules)), col("rule"))
        findings_df = self._current().select(
            "address",
            rule_position.alias("place"),
            explode("findings").alias("finding"),
        )
        ordered = sort_array(collect_set(struct("finding.start", "place", "finding")))
        blob_col = unique_column_name(versions, "blob")
        joined_df = join_by_content_hash(
            versions,
            text,
            findings_df.groupBy("address").agg(ordered.finding.alias("findings")),
            blob_col,
        )
        return joined_df.withColumn(
            "findings", coalesce(col(blob_col).findings, array())
        ).drop(blob_col)

    def redact(
        self, versions: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Replace every secret with ``SECRET_PLACEHOLDER``, preserving all rows, columns and texts without secrets."""
        scanned_df = self.scan(
            nest_columns(versions, text).withColumn("key", col("row")[key]), "key"
        )
        starts = col("findings.secret_start")
        ends = col("findings.end")
        return unnest_columns(
            scanned_df,
            text,
            replace_spans(
                self.spark, clean_text("text"), starts, ends, SECRET_PLACEHOLDER
            ),
        )

    def _current(self) -> DataFrame:
        return self.entries().where(col("rule").isin(*self.rules))


def _scan_texts(rules: dict[str, Rule], texts: pa.Array, due: pa.Array) -> pa.Array:
    pending_mask = (
        due.flatten().to_numpy(zero_copy_only=False).reshape(len(texts), len(rules))
    )
    scans = [
        {rule_id: [] for rule_id, is_pending in zip(rules, row) if is_pending}
        for row in pending_mask.tolist()
    ]
    for (rule_id, rule), is_pending in zip(rules.items(), pending_mask.T):
        for row_idx, match in rule.matches(pc.if_else(is_pending, texts, None)):
            secret_start = match.start(
                "secret" if "secret" in match.re.groupindex else 0
            )
            scans[row_idx][rule_id].append((rule.kind, *match.span(), secret_start))
    return pa.array([list(scan.items()) for scan in scans], _SCANS_TYPE)
