"""Address rules and quotation links against plain Python on random rows.

All addresses and messages are made up for the tests.
"""

import random

import pytest

from wagescope.llm import quotations, url_filter


def _verdict(url, entries):
    """Rule and verdict of the longest entry that covers ``url``, found by trying them all."""
    if "://" not in (url or ""):
        return None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.index(mark) for mark in "/?#" if mark in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in entries
            if (host == h or host.endswith("." + h)) and (path.startswith(p) if p.endswith("/") else path == p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_address_rules_equal_trying_every_entry(spark):
    rng = random.Random(21)
    host = lambda: ".".join(rng.choice(["a", "b", "net", "org"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice(["x", "y", "/", "de/"]) for _ in range(rng.randint(0, 4)))
    listed = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(60)}
    entries = [(h, p, verdict) for (h, p), verdict in listed.items()]
    urls = [rng.choice(["http://", "HTTPS://", "x", "://"]) + rng.choice([str.upper, str.lower])(host())
            + rng.choice(["", path(), path()]) + rng.choice(["", "?q=/de/", "#/x"]) for _ in range(2000)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                spark.createDataFrame(entries, "host string, path string, verdict string")).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == {k: _verdict(url, entries) for k, url in enumerate(urls)}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_quotations_equal_looking_through_all_earlier_messages(spark, coalesce):
    rng = random.Random(22)
    levels = {}  # the message's own text, then what it quotes, level by level
    for k in range(600):
        answered = levels[rng.randrange(k)] if k and rng.random() < 0.8 else []
        own = "Thanks!" if rng.random() < 0.5 else rng.choice(["Yes.", "No.", f"Point {rng.randrange(40)}"])
        levels[k] = [own, *answered[:rng.randint(1, 3)]]
    expected = {}
    for k, texts in levels.items():
        whole = lambda texts, level: (texts[level], texts[level + 1] if level + 1 < len(texts) else "")
        writers = ([m for m in range(k) if whole(levels[m], 0) == whole(texts, level)] for level in range(1, len(texts)))
        expected[k] = next((found[-1] for found in writers if found), None)
    rows = [(k, "\n".join("> " * level + text for level, text in enumerate(texts))) for k, texts in levels.items()]
    # Without merging of small partitions, "Thanks!" lies in several ranges.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string"), least_length=1000).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r["message_id"]: r["parent_id"] for r in got} == expected
    first = {}
    for k in range(600):
        first[k] = k if expected[k] is None else first[expected[k]]
    assert {r["message_id"]: r["conversation_id"] for r in got} == first
