"""Hashed-feature queries against DuckDB-extracted values hashed by a plain-Python MurmurHash3."""

from adloom.plans import impressions
from tests.oracle import duckdb_rows


def murmur3_x86_32(data: bytes, seed: int = 0) -> int:
    """Textbook MurmurHash3 x86_32, one byte string at a time (independent of the library's version)."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & mask
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def _abs_hash(text: str) -> int:
    return abs(murmur3_x86_32(text.encode("utf-8")))


def test_feature_hash_dictionary_matches_python_hash(spark, sf_small):
    sql = open(__file__.replace("test_hash_features.py", "../adloom/plans/sql/impression_slot_encodings.sql")).read()
    head = sql[:sql.rindex("\nSELECT file") + 1]
    pick = """, picked AS (
        SELECT 2 AS idx, 'brand' AS name, f[2] AS value FROM valid UNION ALL
        SELECT 3, 'category', f[6] FROM valid UNION ALL
        SELECT 10, 'sellerCode', regexp_replace(f[9], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') FROM valid UNION ALL
        SELECT 11, 'pog', regexp_replace(f[12], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') FROM valid UNION ALL
        SELECT 17, 'relevancy_category', f[23] FROM valid UNION ALL
        SELECT 23, 'os', regexp_replace(f[32], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') FROM valid UNION ALL
        SELECT 24, 'browser', regexp_replace(f[33], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') FROM valid
    )
    SELECT DISTINCT idx, name, value FROM picked WHERE value IS NOT NULL"""
    _, rows = duckdb_rows(head + pick, sf_small)
    want = sorted((idx, name, value, _abs_hash(value)) for idx, name, value in rows)
    got = sorted(tuple(r) for r in impressions.feature_hash_dictionary(spark, sf_small).collect())
    assert got == want
