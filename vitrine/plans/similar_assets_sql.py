"""Plain SQL query for similar assets, using brute-force pairwise comparison."""

from vitrine.plans.shared_sql import TEXT_VECTORS_CTE

COLD_ASSET_NEIGHBORS_SQL = f"""
WITH {TEXT_VECTORS_CTE},
pairs AS (
    SELECT a.asset_id, b.asset_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM (FROM text_vectors ANTI JOIN interactions USING (asset_id)) a JOIN text_vectors b ON a.asset_id <> b.asset_id)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT AS rank,
       neighbor_id, similarity
FROM pairs QUALIFY rank <= 10"""
