"""Reference implementations of the near-duplicate jobs, as DuckDB SQL that compares all pairs.

These queries document the expected results and are used to test the distributed versions. They are
only suitable for small tables.
"""

_COMPONENTS_CTE = """
reachable(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
), components AS (
    SELECT id, min(other) AS component_id FROM reachable GROUP BY id
)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.id, b.id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT
    id AS vec_id,
    (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
    component_id,
    id = component_id AS kept
FROM components
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([
        array_to_string(words[first : first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM items WHERE len(words) > 0
), sizes AS (
    SELECT id, count(shingle) AS n_shingles FROM items LEFT JOIN shingles USING (id) GROUP BY id
), sized AS (
    FROM shingles JOIN sizes USING (id)
), links AS (
    SELECT a.id, b.id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.id, b.id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept
FROM sizes JOIN components USING (id)
"""

FINGERPRINT_MATCHES = f"SELECT doc_id, component_id FROM ({NEAR_DUPLICATES})"
