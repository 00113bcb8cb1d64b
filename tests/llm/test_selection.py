"""Importance resampling, personal data and vector clusters against plain Python, with odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludometrics.llm.personal_data import KINDS, estimate_labels, find_personal_data, masked
from ludometrics.llm.resampling import fit_resampler, ranked_draw
from ludometrics.llm.vector_clusters import cluster_vectors

from .samples import frame, odd_rows, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_the_highest_scores(spark, longest):
    rows = odd_rows() + [(100 + i, sentence(i, 30 + i, "abc"), "x") for i in range(60)] + [(99, "x" * 300 + " Ünï " * 30, None)]
    target = [(1, sentence(7, 200, "abcd"), "t"), (2, None, "t")]
    docs = frame(spark, rows)
    model, scored = fit_resampler(docs, frame(spark, target), percent=30, longest=longest, buckets=500, accuracy=4)
    found = ranked_draw(model, scored).collect()

    used, wanted = Counter(), Counter()
    for _, text, _ in rows:
        used.update(features(text, longest)[1])
    for _, text, _ in target:
        wanted.update(features(text, longest)[1])
    s, t = sum(used.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((used[b] + 1) * (t + 500)))) for b in range(500)]
    expected = []
    for doc_id, text, _ in rows:
        n_words, buckets = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((n_words, (-score, doc_id is None, doc_id), len(buckets), weight))
    drawn = sorted(e[1] for e in expected if e[0] >= 20)
    drawn = drawn[: 30 * len(drawn) // 100]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter((e[1][2], e[2], e[3], -e[1][0]) for e in expected)
    assert [(-r.score, r.doc_id is None, r.doc_id) for r in sorted(found, key=lambda r: r["rank"] or 0) if r["rank"]] == drawn

    documents = model.drawn_documents(docs)
    assert documents.columns == docs.columns
    assert sorted(r.doc_id for r in documents.collect()) == sorted(d[2] for d in drawn)
    assert {r.size for r in documents.collect()} == {"own"}


def test_resampling_of_nothing(spark):
    docs = frame(spark, odd_rows())
    model, scored = fit_resampler(docs.limit(0), docs)
    assert ranked_draw(model, scored).count() == 0
    model, scored = fit_resampler(docs, docs.limit(0))
    assert ranked_draw(model, scored).count() == len(odd_rows())


STRICT = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text):
    found = []
    for kind, pattern in enumerate(STRICT):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or (kind == 1 and all(int(part) < 256 for part in m[0].split(".")))
                or (kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == 3 and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


# Addresses and numbers are made up for these tests.
PRIVATE = [
    "Mail ann.lee+x@mail.example.com_b@c.example, or é@x.y z@@q.example.org",
    "ß 10.0.0.1 1.2.3.4.5.6.7.8.9 256.1.1.1 000255.1.1.1 v1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 5500 0000 0000 0004 5500000000000004",
    "+1 (212) 555-0100 12 call +49 30 555 0101. +1 555 +12 345 678 9 ((",
    "\n".join(f"line {i} 10.1.{i % 300}.{i % 256} +1 212 555 {i:04}" for i in range(700)),
    "a" * 60_000,
    "7" * 30_000 + " " + "1.2." * 5_000 + "a." * 5_000 + "@" + "b." * 5_000,
]


def test_strict_spans_equal_plain_regular_expressions(spark):
    rows = odd_rows() + [(200 + i, text, "x") for i, text in enumerate(PRIVATE)]
    found, _ = find_personal_data(frame(spark, rows))
    got = Counter((r.doc_id, tuple((s.start, s.kind, s.end) for s in r.spans if s.base)) for r in found.collect())
    assert got == Counter((doc_id, tuple(strict_spans(text))) for doc_id, text, _ in rows)


def test_votes_add_spans_that_strict_patterns_miss(spark):
    cards = ["4111111111111111", "5500000000000004", "4012888888881881"]
    rows = [(i, f"paid by {cards[i % 3]} today", "x") for i in range(60)]
    rows += [(100 + i, f"number {cards[i % 3][:-1]}{(int(cards[i % 3][-1]) + 1) % 10} here", "x") for i in range(60)]
    rows.append((500, f"paid by {cards[0]} {cards[1]} today", "x"))  # read as one number of 32 digits by the strict pattern
    docs = frame(spark, rows)
    found, model = find_personal_data(docs)
    spans = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[500] == [("card", 8, 24), ("card", 25, 41)]
    assert not any(spans[100 + i] for i in range(60))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", masked(F.col("text"), model).alias("text")).collect()}
    assert texts[500] == "paid by [card] [card] today"
    assert texts[100] == rows[60][1]


def test_labels_follow_the_reliable_labelers():
    # The first two labelers agree with the truth nine times in ten, the third is a coin.
    counts = Counter()
    for truth in "yn":
        for bits in range(8):
            other = "n" if truth == "y" else "y"
            wrong = [bits >> i & 1 for i in range(3)]
            votes = "0" + "".join(other if w else truth for w in wrong)
            counts[votes] += (1 if wrong[0] else 9) * (1 if wrong[1] else 9)
    truth = estimate_labels(counts.items())
    assert truth["0yyn"] > 0.9 > 0.1 > truth["0nny"]
    assert estimate_labels([]) == {}


def test_no_documents_have_no_personal_data(spark):
    found, model = find_personal_data(frame(spark, odd_rows()).limit(0))
    assert found.count() == 0 and set(model.weights) == {0.0}


def plain_clusters(rows, dim, k, rounds):
    rows = [(i, v) for i, v in rows if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for turn in range(rounds + 1):
        placed = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in rows]
        if turn == rounds:
            return Counter((i, n, d) for (i, _), (d, n) in zip(rows, placed, strict=True)), centroids
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(rows, placed, strict=True) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]


def test_clusters_equal_full_comparison(spark):
    numbers = [math.sin(i * i) * (1 + i % 5) for i in range(3_000)]
    rows = [(i, numbers[i * 4 : i * 4 + 4]) for i in range(700)]
    rows += [(700, rows[3][1])] * 40  # copies
    rows += [(None, rows[5][1]), (801, None), (802, [1.0]), (803, [1.0, None, 0.0, 0.0]), (804, [math.nan, 0.0, 0.0, 0.0]), (805, [math.inf] * 4)]
    rows += [(806, [30_000.0, -30_000.0, 0.5, 0.0]), (807, [])]
    vectors = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<double>, cluster int, distance int")
    for k in (9, 2_000):
        assigned, centroids = cluster_vectors(vectors, dim=4, clusters=k, rounds=8)
        expected, means = plain_clusters(rows, 4, k, 8)
        assert Counter(tuple(r) for r in assigned.collect()) == expected
        assert centroids.tolist() == means
    assigned, centroids = cluster_vectors(vectors.limit(0), dim=4)
    assert assigned.count() == 0 and len(centroids) == 0
