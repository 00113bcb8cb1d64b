"""Operators on documents against plain Python, on small tables with odd rows."""

import math
import re
from collections import Counter
from pathlib import Path

import pytest

from ludometrics.llm.decontamination import benchmark_overlap, decontaminate
from ludometrics.llm.mixing import mix_sources, mixed_texts
from ludometrics.llm.near_duplicates import near_duplicates, remove_near_duplicates
from ludometrics.llm.quality import quality_rules, without_lines
from ludometrics.llm.toxicity import fit_toxicity, score_toxicity

from .samples import frame, odd_rows, sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(rows):
    """Smallest id reachable over links of similarity 0.75, by comparing all pairs."""
    root = list(range(len(rows)))
    sets = [shingles(text) for _, text in rows]
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = [min((rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    return Counter((row[0], len(s), i) for row, s, i in zip(rows, sets, ids, strict=True))


def test_near_duplicates_match_all_pairs(spark):
    rows = odd_rows()
    for group in range(12):  # chains of copies, each a little further from the first
        words = sentence(100 + group, 120).split()
        for copy in range(9):
            words[(copy * 13) % 120] = f"edit{copy}"
            rows.append((100 * (group + 1) + copy, " ".join(words), "x"))
    found = near_duplicates(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components([r[:2] for r in rows])


def test_one_near_duplicate_stays(spark):
    docs = frame(spark, odd_rows())
    kept = remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id or 0 for r in kept.select("doc_id").collect())
    assert ids == [0, 0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_near_duplicates_leave_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return blocks.mkString(" ").count(".data")

    before = shuffle_files()
    groups = near_duplicates(frame(spark, odd_rows()))
    assert shuffle_files() <= before
    assert groups.count() == len(odd_rows())


def test_equal_texts_with_and_without_id_are_one_group(spark):
    text = sentence(1)
    docs = frame(spark, [(None, text, "a"), (3, text, "a"), (2, text, "a")])
    assert {r.component_id for r in near_duplicates(docs).collect()} == {2}
    assert [r.doc_id for r in remove_near_duplicates(docs).collect()] == [2]


def test_quality_counts_match_plain_python(spark):
    rows = odd_rows()
    found = {r.text: r for r in quality_rules(frame(spark, rows)).collect()}
    for _, text, _ in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        row = found[text]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or len(repeated) * 100 > 50 * len(words))
    assert quality_rules(frame(spark, rows)).count() == len(rows)


def test_lines_of_many_texts_are_removed(spark):
    common = sentence(5, 40)
    rows = [(i, f"{common}\n{sentence(1000 + i, 30)}", "host") for i in range(30)]  # mostly the common line
    rows += [(100 + i, f"{sentence(2000 + i, 90)}\n{common.upper()}", "host") for i in range(5)]
    rows += [(200 + i, f"{common}\n{sentence(7, 30)}", "other") for i in range(40)]  # copies of one text
    judged = quality_rules(frame(spark, rows)).withColumn("clean", without_lines("text", "common_lines"))
    found = {r.doc_id: r for r in judged.collect()}
    assert not any(found[i].kept for i in range(30))
    assert all(found[100 + i].kept and found[100 + i].removed_words == 40 for i in range(5))
    assert all(found[200 + i].kept and found[200 + i].removed_words == 0 for i in range(40))
    assert found[100].clean == sentence(2000, 90) + "\n"


def test_benchmark_windows_match_plain_python(spark):
    passage, short = sentence(50, 30), "tiny ITEM, here"
    items = spark.createDataFrame([(1, passage), (2, short), (10, passage[:200]), (3, None), (None, "!!")], "item_id int, text string")
    cut = " ".join(passage.split()[:20])
    rows = [*odd_rows(), (20, sentence(51, 30) + " " + cut.upper() + ". End", "a"), (21, "a Tiny-item here " + sentence(52, 200), "a")]
    docs = frame(spark, rows)
    found = {r.doc_id: r for r in benchmark_overlap(docs, items).collect()}
    assert found[20].items == ["1", "10"] and found[20].hit_words == list(range(30, 50)) and found[20].contaminated
    assert found[21].items == ["2"] and found[21].hit_words == [1, 2, 3] and not found[21].contaminated
    assert all(not r.hit_words for i, r in found.items() if i not in (20, 21))
    assert decontaminate(docs, items).count() == len(rows) - 1
    cleaned = decontaminate(docs, items, remove="spans").where("doc_id = 20").first().text
    assert cleaned == sentence(51, 30) + " . End"


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("ludometrics.llm.decontamination.BROADCAST_CHARS", 100)
    items = spark.createDataFrame([(i, sentence(i, 20)) for i in range(60, 66)], "item_id int, text string")
    docs = frame(spark, [(i, sentence(i, 20) + " " + sentence(i + 1, 20), "a") for i in range(60, 65)])
    found = {r.doc_id: r for r in benchmark_overlap(docs, items).collect()}
    assert all(r.items == [str(i), str(i + 1)] and len(r.hit_words) == 40 for i, r in found.items())


def test_mixture_meets_its_targets(spark):
    rows = odd_rows() + [(1000 + i, sentence(i, 20 + i), f"s{i % 4}") for i in range(200)]
    docs = frame(spark, rows)
    mixed = mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert Counter(mixed) == Counter(mix_sources(docs.repartition(3)).select("doc_id", "source", "size", "source_size", "target", "taken").collect())
    sources = sorted({r.source for r in mixed}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r.size for r in mixed if r.source == s) for s in sources}
    targets, open_, left = {}, dict(zip(sources, [3, 1, 2] * 3, strict=False)), 1.5 * sum(sizes.values())
    while full := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]]:
        for s in full:
            targets[s] = 2.0 * sizes[s]
            del open_[s]
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for s in sources:
        own = [r for r in mixed if r.source == s]
        assert all(math.isclose(r.target, targets[s], abs_tol=1e-6) and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= 2
    texts = mixed_texts(docs)
    assert texts.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == sum(r.taken for r in mixed)


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    def text(i):
        words = sentence(i, 40).split()
        return " ".join(words[:20] + (["zorgblat", "quimfek"] if i % 4 == 0 else []) + words[20:])

    rows = [(i, text(i), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows[:300] + [(1, None, 1), (2, "x", None), (3, "y", 7)], "doc_id int, text string, toxic int")
    model = fit_toxicity(labelled)
    scored = score_toxicity(frame(spark, [(r[0], r[1], "a") for r in rows[300:]] + odd_rows()), model)
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= s <= 1 for s in found.values())
    only = fit_toxicity(labelled.where("toxic = 0"))
    assert score_toxicity(frame(spark, [(1, "a", "a")]), only).first().toxicity < 0.1
