"""Word-based corpus operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import decontamination, language_model, ngram_jaccard, piece_counts, quality_ranking
from orderlens.llm.token_ids import read_vocabulary, vocabulary_path

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, set_key string, seed int, component_id int"


def words(text):
    return (text or "").encode().lower().split()


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)


def corpus():
    draw = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "a b c d e"), (6, "a  b\tc\nd e"), (7, "a b c d e f g h i"), (8, "b c d e f g h i")]
    line = " ".join(draw.choices(WORDS, k=25))
    for group in range(12):
        base = draw.choices(WORDS, k=draw.choice([9, 14, 40, 120, 600]))
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 20)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            rows.append((100 - len(rows), " ".join(copy) + (f"\n{line}" if group % 2 else "")))
    rows.append((999, " ".join(draw.choices(WORDS, k=30_000))))
    return rows


def near_groups(rows):
    sets = {}
    for doc_id, text in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark):
    rows = corpus()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard.near_duplicates(frame(spark, rows)).collect()}
    assert found == near_groups(rows)


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    left = ngram_jaccard.without_near_duplicates(frame(spark, rows + rows[-1:]))
    assert left.columns == ["doc_id", "text", "set_key", "seed", "component_id"]
    assert sorted(r.doc_id for r in left.collect()) == sorted({c for _, c in near_groups(rows).values()})


def test_linked_sets_share_enough_signatures():
    import numpy as np

    draw = np.random.default_rng(3)
    for size in (9, 10, 13, 14, 30, 200, 1500):
        for _ in range(40):
            both = draw.integers(0, 2**63, size, dtype=np.uint64)
            more = draw.integers(0, 2**63, size // 4, dtype=np.uint64)
            a, b = np.unique(both), np.unique(np.append(both, more))
            bands = [{*map(int, signs)} for signs, _ in ngram_jaccard.signatures(b)]
            assert any(len({*map(int, signs)} & other) >= shared for signs, shared in ngram_jaccard.signatures(a) for other in bands)


def test_sets_of_a_frequent_signature_get_one_number(monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "FREQUENT", 10)
    rows = [(1, i) for i in range(13)] + [(2, i) for i in range(15)]
    batches = []
    for part in (rows[:12], rows[12:]):  # the first signature's last row comes with a flood of the second
        columns = [pa.array([r[0] for r in part], pa.int64()), pa.array([r[1] for r in part], pa.int64()), pa.array([2] * len(part), pa.int32())]
        batches.append(pa.RecordBatch.from_arrays(columns, ["signature", "set_key", "band_share"]))
    found = [tuple(r.values()) for batch in ngram_jaccard._shared(iter(batches)) for r in batch.to_pylist()]
    assert sorted(found) == [(signature, key, 2, 10) for signature, key in rows]


@pytest.mark.parametrize("changed,found", [(0, True), (2, True), (9, False)])
def test_benchmark_passages_are_found_with_changed_words(spark, changed, found):
    draw = random.Random(changed)
    item = draw.choices(WORDS, k=20)
    copy = list(item)
    for place in (3, 12, 5, 7, 9, 14, 16, 18, 1)[:changed]:
        copy[place] = "other"
    text = " ".join(draw.choices(WORDS, k=50) + copy + draw.choices(WORDS, k=50)).upper()
    documents = frame(spark, [(1, text), (2, " ".join(draw.choices(WORDS, k=300))), (3, None), (4, "")])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(documents, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.item_words, r.matched_words) for r in rows] == ([(1, 7, 20, 20 - changed)] if found else [])
    kept = decontamination.without_benchmark(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == ([2, 3, 4] if found else [1, 2, 3, 4])


def test_short_benchmark_items_are_found(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (1, 3, 7, 8, 9)}
    texts, wanted = [], set()
    for n, item in items.items():
        for place in range(-1, n):  # -1: no word changed
            copy = [w if k != place else "other" for k, w in enumerate(item)]
            if n >= 8:
                wanted.add((len(texts), n))
            texts.append((len(texts), " ".join(["before", *copy, "after"])))
    texts.append((len(texts), " ".join(items[3])))
    wanted.add((len(texts) - 1, 3))
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()] + [(100, " ")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(frame(spark, [*texts, (999, "")]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted


def test_very_short_items_leave_documents_that_use_their_words(spark):
    texts = ["The answer is yes and the reason is plain", "yes", " YES\n", "Is it so", "well is it so then", None, ""]
    benchmark = spark.createDataFrame([(1, "yes"), (2, "the"), (3, "is it so")], "item_id long, text string")
    documents = frame(spark, list(enumerate(texts)))
    found = decontamination.benchmark_overlaps(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 3)}
    assert {r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()} == {0, 4, 5, 6}


def test_quality_learns_from_chosen_labels_only(spark):
    documents = frame(spark, [(i, f"text {i}") for i in range(40)])
    labels = spark.createDataFrame([(i, i % 3) for i in range(60)], "doc_id long, quality int")
    labelled = quality_ranking.labelled_documents(documents, labels).collect()
    assert {(r.doc_id, r.quality) for r in labelled} == {(i, i % 3) for i in range(40) if i % 3 < 2 and zlib.crc32(str(i).encode()) % 5}
    assert quality_ranking.labelled_documents(documents, labels, 5).count() <= 5


def test_quality_learns_from_every_label(spark, monkeypatch):
    monkeypatch.setattr(quality_ranking, "BLOCK_DOCUMENTS", 3_000)
    # Made-up texts, more than 20,000: bad ones shout.
    documents = spark.range(24_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'BUY NOW!!! ', 'a calm text ') || id AS text")
    blocks = quality_ranking.labelled_blocks(documents.selectExpr("*", "int(doc_id % 4 > 0) AS quality"))
    assert blocks.count() == 8
    assert quality_ranking.block_sums(blocks, lambda f, good: np.array([len(good), good.sum()])).tolist() == [24_000, 18_000]
    predicted = quality_ranking.score_quality(documents, quality_ranking.fit_preferences(blocks))
    assert predicted.where("predicted != int(doc_id % 4 > 0)").count() == 0


def test_preferences_count_all_pairs_of_a_block():
    draw = np.random.default_rng(3)
    x, good, weights = draw.normal(size=(30, 4)), draw.integers(0, 2, 30), draw.normal(size=4)
    difference = np.array([a - b for a in x[good == 1] for b in x[good == 0]])
    wrong = 1 / (1 + np.exp(difference @ weights))
    bend = (difference.T * (wrong * (1 - wrong))) @ difference
    assert quality_ranking.preference_slopes(x, good, weights) == pytest.approx(np.concatenate(([len(difference)], -difference.T @ wrong, bend.ravel())))


def test_documents_without_an_id_are_searched_too(spark):
    item = " ".join(WORDS[:20])
    documents = frame(spark, [(None, f"x {item} y"), (None, "clean"), (None, None), (1, item), (2, "clean")])
    kept = decontamination.without_benchmark(documents, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "clean"), (2, "clean")]


def test_language_model_counts_and_learns_from_pairs(spark):
    draw = random.Random(2)
    texts = []
    for i in range(300):  # two made-up languages, so that a word tells which words follow
        own = WORDS[:40] if i % 2 else WORDS[40:80]
        texts.append((i, " ".join(draw.choices(own, k=50))))
    texts += [(300, None), (301, "never seen words"), (302, "")]
    train = [t for t in texts if t[0] % 5 != 1 and t[0] < 300]
    scored = {r.doc_id: r for r in language_model.score(frame(spark, texts).selectExpr("*", "doc_id % 5 != 1 AND doc_id < 300 AS trains"))[1].collect()}
    seen = Counter(w for _, t in train for w in [*words(t), b""])
    total, distinct = sum(seen.values()), len(seen)
    assert scored.keys() == {i for i, _ in texts}
    for doc_id, text in texts:
        own = [*words(text), b""]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        row = scored[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert row.base_score == pytest.approx(base)
    unseen = [i for i, _ in texts if i % 5 == 1 and i < 300]
    assert sum(scored[i].score - scored[i].base_score for i in unseen) > 0.2 * 50 * len(unseen)


def test_language_model_keeps_every_pair_of_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 20_000)  # several blocks and parts
    monkeypatch.setattr(language_model, "PART_TOKENS", 10_000)
    draw = random.Random(8)
    train = [(i, " ".join(draw.choices(WORDS, k=2000))) for i in range(120)]
    train += [(200 + i, "rareone raretwo") for i in range(2)]  # under 1e-5 of all tokens
    texts = [(1000, "rareone raretwo"), (1001, "raretwo rareone"), (1002, train[5][1]), (1003, None)]
    model, rows = language_model.score(frame(spark, train + train[-1:] + texts).selectExpr("*", "doc_id < 1000 AS trains"))
    rows = rows.collect()
    train += train[-1:]  # a repeated row counts again
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in train + texts)
    scored = {r.doc_id: r for r in rows}
    seen, pairs = Counter(), Counter()
    for _, text in train:
        own = [b"", *words(text), b""]
        seen.update(own[1:])
        pairs.update(zip(own, own[1:]))
    for doc_id, text in texts:
        own, total = [b"", *words(text), b""], 0
        for before, word in zip(own, own[1:]):
            weight = model.weight[int(math.log2(seen[before]))]
            chance = (seen[word] + 0.5) / (sum(seen.values()) + 0.5 * (len(seen) + 1))
            total += math.log10((1 - weight) * chance + weight * pairs[before, word] / seen[before])
        assert scored[doc_id].score == pytest.approx(total)
    assert scored[1000].score > scored[1001].score + 1


def test_language_model_weighs_every_occurrence(spark, monkeypatch):
    weighed = []
    monkeypatch.setattr(language_model, "mixture_weights", lambda h: weighed.append(h.sum()) or np.zeros(len(h)))
    texts = [(i, " ".join(random.Random(i).choices(WORDS[:20], k=100))) for i in range(60)]
    blocks = language_model.encode_blocks(frame(spark, texts).selectExpr("*", "doc_id < 50 AS trains"))
    later = blocks.selectExpr("block + 1 AS block", *blocks.columns[1:])  # a task's second block, not its first
    language_model.learn_weights(later, language_model.count_keys(later))
    assert weighed == [50 * 101]


def test_quality_ranking_on_held_out_labels(spark, sf_dir):
    rows = quality_ranking.quality_scores(spark, sf_dir).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).collect()}
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert sum(p == q for p, q in judged) >= 0.95 * len(judged)


def test_quality_without_both_labels_accepts_everything(spark):
    documents = frame(spark, [(1, None), (2, ""), (3, "Some text.")])
    model = quality_ranking.learn_quality(documents.selectExpr("doc_id", "text", "1 AS quality"))
    assert [r.predicted for r in quality_ranking.score_quality(documents, model).collect()] == [1, 1, 1]
    assert quality_ranking.accepted_documents(documents, model).count() == 3


def test_piece_counts_match_greedy_matching(spark):
    vocabulary = read_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    pieces = piece_counts.byte_level_pieces(vocabulary)

    def greedy(word):
        count = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in pieces or k == 1) :]
            count += 1
        return count

    texts = [(1, None), (2, " "), (3, "The internationalisation of Überraschungen, naïve \U0001f600!!"), (4, "aaaaaaaaaaaaaaaaaaaaaaaab " * 3)]
    rows = piece_counts.piece_counts(frame(spark, texts), vocabulary).collect()
    want = [(i, len((t or "").encode().split()), sum(greedy(b" " + w) for w in (t or "").encode().split())) for i, t in texts]
    assert sorted(tuple(r) for r in rows) == want


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert ngram_jaccard.near_duplicates(none).count() == 0
    assert decontamination.benchmark_overlaps(none, benchmark).count() == 0
    assert language_model.score(none.selectExpr("*", "true AS trains"))[1].count() == 0
