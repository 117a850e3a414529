"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

import xxhash

from cohortkit.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple[int | None, int]], radius: int = 4) -> list[int | None]:
    values = list({value for _, value in prints})
    group = {value: value for value in values}

    def root(value: int) -> int:
        while group[value] != value:
            value = group[value]
        return value

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= radius:
                group[root(a)] = root(b)
    least: dict[int, int | None] = {}
    for key, value in prints:
        known = least.get(root(value))
        least[root(value)] = known if key is None else key if known is None else min(key, known)
    return [least[root(value)] for _, value in prints]


def check(docs) -> None:
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    prints = [(key, plain_fingerprint(text)) for key, text in rows]
    expected = [(key, f"{value:016x}", least) for (key, value), least in zip(prints, plain_groups(prints))]
    found = [tuple(row) for row in simhash.near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_tables(spark):
    for scale in ("sf0.001", "odd"):
        check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet")))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "ÀB c"), (3, "Àb C"), (3, "Àb C"), (None, "lone"), (4, "\x0b x\x1cy \n z w v")]
    check(spark.createDataFrame(rows, "doc_id long, text string"))
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_pair_within_the_radius_shares_a_key():
    masks, draw = [mask & (1 << 64) - 1 for mask in simhash.covering_masks(4)], random.Random(7)
    for _ in range(3000):
        flips = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not flips & mask for mask in masks)


def test_links_of_crowded_keys_connect_the_same_groups(spark):
    draw = random.Random(3)
    prints = list({sum(1 << b for b in draw.sample(range(60), draw.choice([1, 2, 9]))) for _ in range(120)})
    links = simhash.links_by_middle(spark.createDataFrame([(value,) for value in prints], "a long"), 4).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    group = {value: value for value in prints}
    for a, b in links:
        old, new = group[a], group[b]
        group = {value: new if at == old else at for value, at in group.items()}
    assert len(set(group.values())) == len(set(plain_groups([(value, value) for value in prints])))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, text, 3), (9, "another text", 4), (None, "without id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row["key"] for row in kept.collect()) == [2, 4, 5]
