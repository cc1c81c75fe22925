"""DuckDB SQL equivalents of the corpus jobs that can be expressed in SQL."""


def build_hard_negatives_sql(table_name: str) -> str:
    """Return a brute-force query for the default miner's triplets, using every 50th ``vec_id`` as an anchor."""
    return f"""
        WITH usable AS (
            SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
            FROM {table_name}
            WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
        scored AS (
            SELECT a.vec_id AS anchor_id, r.vec_id AS id, a.label = r.label AS is_same,
                   list_dot_product(a.vector, r.vector)::BIGINT AS score
            FROM usable a JOIN usable r ON a.vec_id != r.vec_id WHERE a.vec_id % 50 = 0),
        positives AS (
            FROM scored WHERE is_same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5)
        SELECT anchor_id, p.id AS positive_id,
               row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank,
               n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
        FROM positives p JOIN scored n USING (anchor_id)
        WHERE NOT n.is_same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
        QUALIFY rank <= 3"""


HARD_NEGATIVES = build_hard_negatives_sql("embeddings")
