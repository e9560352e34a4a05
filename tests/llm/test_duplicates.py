"""Exact and near duplicates, shared passages, recurring lines and benchmark items."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

from tests.llm.corpora import ODD_TEXTS, documents, prose
from trailflow.llm import (
    containment,
    exact_duplicates,
    line_templates,
    passages,
    similarity_join,
)
from trailflow.operators.components import connected_components


def test_exact_duplicates_equal_plain_grouping(spark):
    texts = [*ODD_TEXTS, (10, ""), (11, "Same text here, twice"), (12, "x "), (13, "x")]
    groups = defaultdict(list)
    for doc, text in texts:
        groups[text or ""].append(doc)
    for capacity in (1_000_000, 1):
        rows = exact_duplicates.exact_duplicates(documents(spark, texts), capacity=capacity)
        found = sorted(map(tuple, rows.collect()), key=repr)
        wanted = []
        for doc, text in texts:
            same = groups[text or ""]
            keep = max((d for d in same if d is not None), default=None)
            digest = hashlib.sha256((text or "").encode()).hexdigest()
            wanted.append((doc, keep, len(same), doc == keep, digest))
        assert found == sorted(wanted, key=repr)
    assert exact_duplicates.exact_duplicates(documents(spark, [])).count() == 0


def test_overfull_buckets_split_until_they_fit(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key")
    directory = exact_duplicates.bucket_directory(keys, capacity=300)
    placed = keys.withColumn("prefix", exact_duplicates.key_prefix(keys["key"]))
    loads = placed.join(directory, "prefix").groupBy("bucket", "bits").count().collect()
    assert sum(row["count"] for row in loads) == 4000
    assert max(row["count"] for row in loads) <= 300
    assert len({row["bucket"] for row in loads}) == len(loads)
    assert exact_duplicates.bucket_directory(keys, capacity=4000).select("bits").distinct().collect() == [(0,)]


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", (text or "").lower())
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def test_similarity_join_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SMALL_NODE", 8)
    texts = [(i, t) for i, t in ODD_TEXTS if i != 5]
    for base in range(12):
        text = prose(base, 120)
        texts += [(100 + 40 * base + k, edited(text, *range(0, k, 3))) for k in range(6)]
    crowd = prose(99, 150)
    texts += [(2000 + k, edited(crowd, 3 * k, 3 * k + 1)) for k in range(40)]
    docs = {i: shingle_set(t) for i, t in texts if i is not None}
    links, parent = dict.fromkeys(docs, 0), {i: i for i in docs}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in itertools.combinations(docs.items(), 2):
        if a and b and len(a & b) / len(a | b) >= similarity_join.SIMILAR:
            links[i] += 1
            links[j] += 1
            x, y = sorted((root(i), root(j)))
            parent[y] = x
    found = similarity_join.similar_documents(documents(spark, texts)).collect()
    assert {tuple(r) for r in found} == {(i, root(i), links[i]) for i in docs}
    assert len(found) == len(docs)
    assert similarity_join.similar_documents(documents(spark, [])).count() == 0


def test_components_of_long_paths_and_stars(spark):
    pairs = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(5, 5), (7, None)]
    links = spark.createDataFrame(pairs, "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 160)}


def test_items_inside_documents_are_found(spark):
    items = [(k, prose(500 + k, 8 + 9 * k)) for k in range(8)] + [(20, "too short"), (21, None), (None, prose(1, 20))]
    inside = [(k, f"{prose(k, 400)} {items[k][1].upper()}, {prose(90 + k, 2000)}") for k in range(8)]
    half = [(30 + k, prose(k, 50) + " " + " ".join(items[k][1].split()[: 4 + 4 * k])) for k in range(8)]
    near = [(50, prose(77, 90) + " " + edited(items[7][1], 0, 30) + " end")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [*ODD_TEXTS, *((100 + i, t) for i, t in [*inside, *half, *near])]
    rows = containment.contained_items(documents(spark, texts), table).collect()
    wanted = {
        (i, k, len(shingle_set(item) & shingle_set(text)) / len(shingle_set(item)))
        for (i, text), (k, item) in itertools.product(texts, items)
        if None not in (i, k) and len((item or "").split()) >= 5
    }
    assert {tuple(r) for r in rows} == {w for w in wanted if w[2] >= containment.CONTAINED}
    assert {(100 + k, k) for k in range(8)} | {(150, 7)} == {(r.doc_id, r.item_id) for r in rows}
    assert containment.contained_items(documents(spark, []), table).count() == 0
    assert containment.contained_items(documents(spark, texts), table.limit(0)).count() == 0


def test_passages_shared_by_documents_are_found_wherever_they_stand(spark):
    passage, short = prose(700, 55), prose(701, 15)
    texts = [(k, f"{prose(k, 40 + 7 * k)} {passage} {prose(60 + k, 33)}") for k in range(10, 16)]
    texts += [(k, f"{prose(k, 90)} {short} {prose(80 + k, 33)}") for k in range(20, 26)]
    repeated = prose(702, 60)
    texts += [(30, f"{repeated} {prose(30, 50)} {repeated}")]
    rows = passages.repeated_passages(documents(spark, [*ODD_TEXTS, *texts])).collect()
    assert {r.doc_id for r in rows} == set(range(10, 16))
    assert {r.doc_id for r in rows if r.removed} == set(range(11, 16))
    for row in rows:
        words = dict(texts)[row.doc_id].split()[row.word_start : row.word_end]
        assert " ".join(words) in passage
        assert row.keep_id == 10
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_passages_with_a_changed_word_are_found_whole(spark):
    texts = []
    for k in range(12):
        passage = prose(800 + k, 50 + k)
        texts += [(2 * k, f"{prose(k, 40)} first {passage} last"), (2 * k + 1, f"{prose(50 + k, 30)} one {edited(passage, 25)} two")]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    found = sorted((r.doc_id, r.word_start, r.word_end, r.keep_id, r.removed) for r in rows)
    wanted = [(2 * k, 41, 91 + k, 2 * k, False) for k in range(12)]
    assert found == sorted(wanted + [(2 * k + 1, 31, 81 + k, 2 * k, True) for k in range(12)])


def test_equal_passages_are_reported_from_their_first_word_to_their_last(spark):
    common = prose(900, 22)
    texts = [(k, f"{prose(k, 50)} a{k} {common} b{k} {prose(30 + k, 40)}") for k in range(4)]
    wide = f"{prose(901, 12)} {common} {prose(902, 12)}"
    texts += [(k, f"{prose(k, 30)} a{k} {wide} b{k} {prose(30 + k, 40)}") for k in (10, 11)]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.word_start, r.word_end) for r in rows if r.doc_id < 10} == {(51, 73)}
    assert {r.doc_id for r in rows if not r.removed} == {0, 10}
    for doc, wanted in ((1, (51, 73)), (11, (31, 77))):
        removed = [(r.word_start, r.word_end) for r in rows if r.doc_id == doc and r.removed]
        assert (min(a for a, _ in removed), max(b for _, b in removed)) == wanted


def test_recurring_lines_are_dropped_with_their_variable_fields(spark):
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]
    texts = [
        (k, f"{prose(k, 9)}\nCopyright notice {2000 + k} of the {name} press group\n{prose(50 + k, 9)}")
        for k, name in enumerate(names)
    ]
    copies = [(40 + k, "one text\nwith three lines here\nin many copies of it") for k in range(9)]
    docs = documents(spark, [*((i, t) for i, t in ODD_TEXTS if i and i > 6), *((100 + i, t) for i, t in texts), *copies])
    rows = line_templates.drop_recurring_lines(docs, recurring=6).collect()
    found = {r.doc_id: (r.n_dropped, r.text) for r in rows}
    for k, text in texts:
        lines = text.split("\n")
        assert found[100 + k] == (1, f"{lines[0]}\n{lines[2]}")
    assert all(found[i] == (0, t) for i, t in copies)
    assert len(rows) == docs.count()
    [template] = {r.template for r in line_templates.recurring_lines(docs, recurring=6).collect()}
    assert template == "Copyright notice <*> of the <*> press group"
    odd = line_templates.drop_recurring_lines(documents(spark, ODD_TEXTS)).collect()
    assert sorted(((r.doc_id, r.text) for r in odd), key=repr) == sorted(ODD_TEXTS, key=repr)
    assert line_templates.drop_recurring_lines(documents(spark, [])).count() == 0


def test_short_recurring_lines_are_dropped(spark):
    texts = [(k, f"{prose(k, 9)}\nPage {k}\n\n无空格的页脚\n{prose(50 + k, 1)}{k}x\nAll rights") for k in range(12)]
    rows = line_templates.drop_recurring_lines(documents(spark, texts), recurring=12).collect()
    for row in rows:
        lines = dict(texts)[row.doc_id].split("\n")
        assert (row.n_dropped, row.text) == (3, "\n".join([lines[0], "", lines[4]]))


def test_words_shared_with_another_than_the_first_document_are_found(spark):
    texts = []
    for k in range(20):
        lead, common = prose(1000 + k, 21), prose(1100 + k, 40)
        texts.append((10 * k, f"{prose(k, 30)} {common} {prose(50 + k, 30)}"))
        texts += [(10 * k + n, f"{prose(90 * n + k, 35)} {lead} changed{n} {common} {prose(70 * n + k, 9)}") for n in (1, 2)]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    removed = {(r.doc_id, r.word_start, r.word_end) for r in rows if r.removed}
    assert {(10 * k + 2, 35, 97) for k in range(20)} <= removed
    assert {(10 * k + 1, 57, 97) for k in range(20)} <= removed
    assert not any(r.removed for r in rows if r.doc_id % 10 == 0)


def test_nearly_all_words_of_planted_passages_are_found(spark):
    """Passages of 50 to 120 words in which one word in 45 differs between two to nine documents."""
    rng, texts, wanted = random.Random(4), {}, {}
    for k in range(60):
        words = prose(2000 + k, rng.randint(50, 120)).split()
        changed = [start + rng.randrange(45) for start in range(0, len(words) - 45, 45)]
        for n in range(rng.randint(2, 9)):
            copy = words.copy()
            for at in changed:
                copy[at] = f"new{n}"
            before, after = (prose(rng.randrange(2**40), rng.randint(5, 60)).split() for _ in range(2))
            texts[10 * k + n] = " ".join(before + copy + after)
            if n:
                wanted[10 * k + n] = set(range(len(before), len(before) + len(copy)))
    rows = passages.repeated_passages(documents(spark, list(texts.items()))).collect()
    removed = {doc: set() for doc in texts}
    for row in rows:
        if row.removed:
            removed[row.doc_id] |= set(range(row.word_start, row.word_end))
    found = sum(len(removed[doc] & words) for doc, words in wanted.items())
    assert found >= 0.9 * sum(map(len, wanted.values()))
    assert sum(map(len, removed.values())) - found <= 0.01 * found


def test_unrelated_lines_of_equal_length_stay(spark):
    variants = ["In the morning we walk along the quiet river", "In the evening we ride along the noisy river"]
    variants.append("In the evening you ride past the noisy market")
    texts = [(k, f"{variants[k % 3]}\n{prose(k, 12)}") for k in range(9)]
    others = [(100 + k, f"In the {prose(300 + k, 7)}\n{prose(400 + k, 12)}") for k in range(20)]
    rows = line_templates.drop_recurring_lines(documents(spark, [*texts, *others]), recurring=3).collect()
    found = {r.doc_id: r.n_dropped for r in rows}
    assert all(found[k] == 1 for k in range(9)) and not any(found[k] for k, _ in others)
