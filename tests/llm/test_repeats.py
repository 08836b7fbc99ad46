"""Tests for repeated-passage detection against a brute-force count of every sliding window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lanecost.llm import queries
from lanecost.llm.repeats.multikey import suffix_array
from lanecost.llm.repeats.removal import find_repeats, remove_repeats
from lanecost.llm.repeats.segments import (
    split_segments,
    pack_segments,
    sample_keys,
    unpack_segments,
)
from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    generate_random_text,
    sha256,
    read_table_rows,
    replace_random_words,
)


def brute_force_repeats(texts, window):
    """Yield each text's maximal repeated byte spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        remainder = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield [run.span() for run in re.finditer(b"x+", repeat_mask)], remainder


def assert_matches_brute_force(spark, texts, window, bucket_bytes):
    actual = find_repeats(
        documents(spark, list(enumerate(texts))), window, bucket_bytes=bucket_bytes
    ).collect()
    assert [
        (list(map(tuple, row.repeats)), row.remainder) for row in sorted(actual)
    ] == list(brute_force_repeats(texts, window))


def test_multikey_quicksort_sorts_suffixes():
    data = bytes(
        random.Random(1).choices(b"\0a\xff", weights=[1, 30, 1], k=3000)
    ) + bytes(48)
    order, lcp = suffix_array(np.frombuffer(data, np.uint8), np.arange(3000), 40)
    suffixes = [data[start : start + 40] for start in order]
    assert sorted(order) == list(range(3000)) and suffixes == sorted(suffixes)
    assert all(
        a[:n] == b[:n] and (n == 40 or a[n] != b[n])
        for a, b, n in zip(suffixes, suffixes[1:], lcp[1:])
    )


def test_repeats_match_brute_force_with_frequent_passage_and_edge_cases(spark):
    passage = generate_random_text("passage", 60)
    long_text = generate_random_text("long", 15_000)
    exact, short = (
        generate_random_text(seed, 99).replace("é", "e")[:size]
        for seed, size in (("exact", 200), ("short", 199))
    )
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
        exact[:100],
        exact[100:],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "\0" * 300,
        "xyz" * 30_000,
        generate_random_text("self", 50) * 2,
        long_text,
        replace_random_words(long_text, 400, 1),
    ]
    texts += [
        f"{generate_random_text(i, i % 9)} {passage} {generate_random_text(-i, i % 7)}"
        for i in range(300)
    ]
    assert_matches_brute_force(spark, texts, 200, bucket_bytes=40_000)


@pytest.mark.parametrize("window", [16, 23])
def test_dense_repeats_across_bucket_boundaries(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab\0", weights=[12, 2, 1], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, texts, window, bucket_bytes=5000)


def test_duplicate_passages_are_distributed_across_buckets():
    passage = generate_random_text(1, 99).encode()[:200]
    batch = pa.record_batch(
        {"id_key": range(2000), "text_key": [0] * 2000, "bytes": [passage] * 2000}
    )
    keys = sorted(next(sample_keys([batch], 200, 0.5))["key"].to_pylist())
    packed_rows = next(pack_segments([batch], 200, keys[100::100])).to_pylist()
    assert max(len(unpack_segments([row])[0]) for row in packed_rows) < 300


def test_periodic_text_produces_few_segments():
    assert len(list(split_segments(b"ab" * 100_000, 200))) < 30


def test_removal_preserves_valid_utf8_and_extra_columns(spark):
    passage = generate_random_text(1, 60)
    duplicate_text = generate_random_text(2, 60)
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    rows = [(None, f"1é{passage}é2"), (None, f"3©{passage}ê4")]
    rows += [(5, duplicate_text), (5, duplicate_text), (5, "own"), (6, None), (7, "")]
    docs_df = documents(spark, rows).withColumns({"repeats": lit(1), "bytes": lit(2)})
    expected = [(None, "12"), (None, "34"), (5, "own"), (6, None), (7, "")]
    assert_same_rows(
        remove_repeats(docs_df).collect(), [(*row, 1, 2) for row in expected]
    )
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents")
    expected = []
    for row, (spans, remainder) in zip(
        rows, brute_force_repeats([row["text"] for row in rows], 200)
    ):
        num_bytes = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                num_bytes,
                num_bytes - len(remainder),
                len(spans),
                sha256(remainder),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, tiny_dir).collect(), expected)
