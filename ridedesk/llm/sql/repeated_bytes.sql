WITH places AS (
    SELECT
        doc_id,
        place,
        hex(bytes[place:place]) AS byte,
        bytes[place:place + 199] AS following
    FROM (
        SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place
        FROM documents
    )
), starts AS (
    SELECT
        *, octet_length(following) = 200 AND count(*) OVER (PARTITION BY following) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS goes
    FROM starts
), spans AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS begins
    FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (begins) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
        AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
