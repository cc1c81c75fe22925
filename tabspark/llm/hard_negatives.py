"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

A negative that scores as high as the positive is often a mislabelled positive, and one far below gives no training
signal (Moreira et al. 2024). Each positive therefore defines a score window, which ``vector_blocks`` searches exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, forall, struct, xxhash64
from pyspark.sql.types import IntegralType

from tabspark import storage
from tabspark.functions.missing import is_finite
from tabspark.functions.sql import quote
from tabspark.llm.vector_blocks import VectorBlocks
from tabspark.operators.ranking import add_row_number


@dataclass(frozen=True)
class NegativeMiner:
    """Mine hard negatives by descending inner product, after quantising each component x to floor(scale * x).

    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive's negatives are the
    top ``n_negatives`` rows with a different label that score ``lowest_percent`` to ``highest_percent`` of its score.
    """

    n_positives: int = 5
    n_negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "a miner needs a positive, a negative, and a window within 0 to 100 percent"
            )
        if self.scale <= 0:
            raise ValueError(f"the scale must be positive, not {self.scale}")

    def mine(
        self,
        df: DataFrame,
        is_anchor: Column,
        key: str = "vec_id",
        vector: str = "embedding",
        label: str = "label",
        output_dir: str | None = None,
    ) -> DataFrame:
        """Return one row per triplet: ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores.

        Keys must be integers, and ties are broken by the lower key. Rows with a null key, label or vector, or with a
        null or non-finite component, are excluded. Shorter and empty vectors are zero-padded. Duplicate rows count
        separately, but a row with the anchor's key is never its positive. A positive with a negative score has an
        empty window. Other columns are ignored, and empty input gives empty output.

        Vector blocks are written to the new directory ``output_dir``, by default in the cluster's shared storage.
        """
        vector_col = col(quote(vector))
        label_col = col(quote(label))
        is_integral_label = isinstance(df.schema[label].dataType, IntegralType)
        valid_df = df.filter(
            label_col.isNotNull() & forall(vector_col, is_finite)
        ).select(
            col(quote(key)).cast("long").alias("id"),
            (
                label_col.cast("long") if is_integral_label else xxhash64(label_col)
            ).alias("label"),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
            vector_col.alias("vector"),
        )
        output_dir = output_dir or storage.new_checkpoint_path(
            df.sparkSession, "vector_blocks"
        )
        blocks = VectorBlocks.write(
            valid_df.filter("id IS NOT NULL"), self.scale, output_dir
        )

        # Number the anchors in Hilbert curve order, so that those in one batch tend to read the same files.
        ordered_anchors = storage.checkpoint_with_ids(
            blocks.anchors(self.n_positives), "place"
        )
        anchors = add_row_number(ordered_anchors, ["place"], "anchor").drop("place")
        positives = blocks.best(anchors, 1, self.n_positives, same_label=True)
        positive_lists = positives.groupBy("anchor").agg(
            collect_list(struct("id", "score")).alias("positives")
        )
        windows = storage.checkpoint(
            anchors.drop("lows", "highs")
            .join(positive_lists.hint("merge"), "anchor")
            .withColumns(
                {
                    "lows": F.expr(
                        f"transform(positives, p -> -({_floor_div_100(f'-{self.lowest_percent} * p.score')}))"
                    ),
                    "highs": F.expr(
                        f"transform(positives, p -> {_floor_div_100(f'{self.highest_percent} * p.score')})"
                    ),
                }
            )
        )

        negatives = blocks.best(
            windows, self.n_positives, self.n_negatives, same_label=False
        )
        anchor_lookup = windows.selectExpr(
            "anchor", "id AS anchor_id", "positives"
        ).hint("merge")
        return negatives.join(anchor_lookup, "anchor").selectExpr(
            "anchor_id",
            "positives[int(window)].id AS positive_id",
            "rank",
            "id AS negative_id",
            "positives[int(window)].score AS positive_score",
            "score AS negative_score",
        )


def _floor_div_100(expr: str) -> str:
    return f"({expr} - pmod({expr}, 100)) DIV 100"
