"""DuckDB queries for the parts of the corpus jobs that can be expressed in SQL."""

STORED_SIZES = """
WITH steps AS (
    SELECT list(list_reduce(range(8), lambda crc, bit:
        xor(crc >> 1, (crc & 1) * 3988292384), byte) ORDER BY byte) AS step
    FROM range(256) bytes(byte))
SELECT doc_id, strlen(content) + 8 AS size,
    xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(content), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: xor(crc >> 8, step[xor(crc & 255, byte) + 1]), 4294967295)) AS text_crc32
FROM (SELECT doc_id, coalesce(text, '') AS content, (FROM steps) AS step FROM documents)
"""

# Water-filling: any assumed set of capped sources gives a lower bound on the level (words per unit
# of weight) of the remaining sources, so the true level is the maximum of these candidates.
MIX_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER fuller - source_size))
        / (sum(weight) OVER () - sum(weight) OVER fuller + weight) AS level
    FROM sources WINDOW fuller AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
