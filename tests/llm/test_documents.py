"""Document operators against plain Python versions of what they promise."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from tests.llm.conftest import odd_texts, sentence

from tidemark.llm import decontamination, language, lines, packing, sharding, similarity
from tidemark.llm.common import in_slices, table


def test_pieces_are_the_tokenizers_ids_and_fill_sequences_without_gaps(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    capacity = 512
    rows = packing.pack(packing.token_pieces(odd_docs, capacity=capacity), capacity).collect()
    want = Counter()
    for doc_id, text in odd_texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            want[doc_id, start // capacity, start, tuple(ids[start:start + capacity])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity


def test_words_tokenized_together_keep_their_own_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        known = packing._ChunkIds(f.read())
    calls, encode = [], known.tokenizer.encode_batch_fast

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return encode(texts, **options)

    known.tokenizer = Counting()
    # The dotted capital I becomes two characters in lower case, of which one is no letter.
    for words in (sentence(80, 300).split() + ["straße", "漢字", "naïve"], ["İzmir", "plain", "ªº", "e\u0301t"]):
        known.learn([w.encode() for w in words])
        for w in words:
            assert np.frombuffer(known.ids[w.encode()], "<u4").tolist() == tokenizer.encode(w, add_special_tokens=False).ids
    assert len(calls) < 10


@pytest.mark.parametrize("seed", range(12))
def test_planned_sequences_hold_every_piece_and_few_more_than_the_bound(seed):
    pick, capacity = random.Random(seed), 100
    low, high = [(1, 100), (20, 60), (34, 50), (51, 100)][seed % 4]
    counts = Counter(pick.randint(low, high) for _ in range(pick.choice([1, 7, 400])))
    placed, used = Counter(), defaultdict(list)
    for s in packing.plan_sequences(counts, capacity):
        placed[s.length] += s.bins * s.each
        for b in range(s.bins):
            used[s.sequence + b] += [(s.offset + i * s.length, s.length) for i in range(s.each)]
    assert placed == counts
    for own in used.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
    smallest = max(-(-sum(n * c for n, c in counts.items()) // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    assert len(used) <= 11 / 9 * smallest + 4


def test_repeated_line_runs_go_from_later_places(odd_docs):
    docs = sorted(odd_texts(), key=lambda d: (d[0] is None, d[0] or 0))
    own = [[x for x in (t or "").split("\n") if x.strip()] for _, t in docs]
    gone = defaultdict(set)
    for d, mine in enumerate(own):
        for i in range(len(mine)):
            for e in range(d + 1):
                if e != d and docs[e] == docs[d]:
                    continue  # equal rows are one document
                for j in range(i if e == d else len(own[e])):
                    n = 0
                    while i + n < len(mine) and j + n < len(own[e]) and mine[i + n] == own[e][j + n]:
                        n += 1
                    if sum(len(x.split()) for x in mine[i:i + n]) >= 20:
                        gone[d].update(range(i, i + n))
    want = Counter()
    for d, (doc_id, text) in enumerate(docs):
        kept = lines.without(text, [{"start": i, "lines": 1} for i in gone[d]])[0] if gone[d] else text
        want[doc_id, kept, len(gone[d])] += 1
    # Two texts of document 16 share nothing, so their order doesn't matter here.
    found = lines.drop_repeated_lines(odd_docs, min_words=20)
    assert Counter((r.doc_id, r.text, r.lines_removed) for r in found.collect()) == want
    assert set(found.columns) == set(odd_docs.columns)


def _shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_groups_equal_all_pairs(odd_docs):
    docs = odd_texts()
    sets = [_shingles(t, 4) for _, t in docs]
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = Counter()
    for d, (doc_id, _) in enumerate(docs):
        ids = [docs[e][0] for e in range(len(docs)) if group[e] == group[d] and docs[e][0] is not None]
        want[doc_id, len(sets[d]), min(ids, default=doc_id)] += 1
    assert Counter(map(tuple, similarity.similar_groups(odd_docs, words=4, percent=85).collect())) == want
    kept = similarity.one_per_group(odd_docs, words=4, percent=85)
    expected = len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)
    assert kept.count() == expected and kept.columns == odd_docs.columns


def test_large_clusters_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 400)
    base = sentence(50, 100).split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(3, 60)]
    # A chain: each is similar to the next one only, so that groups depend on links across blocks.
    chain = [" ".join(f"w{j}" for j in range(i * 4, i * 4 + 100)) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + chain)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similarity.similar_groups(docs, words=2, percent=90).collect()}
    assert {found[i] for i in range(len(texts))} == {0}
    assert {found[i] for i in range(len(texts), len(found))} == {len(texts)}


def test_documents_chained_by_common_passages_are_taken_apart(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(similarity, "MANY_SETS", 10)
    passages = [sentence(200 + i, 30) for i in range(4)]
    texts = [f"{passages[i % 4]} {passages[(i + 1) % 4]} {sentence(300 + i, 14)}" for i in range(40)]
    # The last ten repeat the first ten, but for one word.
    texts += [f"{t} again" for t in texts[:10]]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    found = similarity.similar_groups(docs, words=4, percent=85, run_dir=str(tmp_path)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i if i < 40 else i - 40) for i in range(50)} and len(found) == 51
    sizes = [sorted(r["count"] for r in spark.read.parquet(f"{tmp_path}/{name}").groupBy("cluster").count().collect())
             for name in ("clusters", "clusters_apart")]
    assert sizes[0][-1] > 10 and sizes[1] == [2] * 10


def test_groups_found_by_rare_shingles_equal_all_pairs(odd_docs, monkeypatch):
    monkeypatch.setattr(similarity, "MANY_SETS", 1)
    test_similar_groups_equal_all_pairs(odd_docs)


def test_leaks_are_found_despite_replaced_words(spark, odd_docs):
    item, short = sentence(70, 30), "only four little words"
    words = item.split()
    changed = words[:7] + ["x"] + words[8:15] + ["y"] + words[16:]
    docs = spark.createDataFrame([
        (1, f"before it {item} after"), (2, " ".join(changed)), (3, " ".join(words[5:20])), (4, " ".join(words[:9])), (5, None),
        (6, ""), (7, "x " + short.upper() + "! y"), (8, " ".join(w if i % 2 else "z" for i, w in enumerate(words))), (1, item)],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(100, item), (101, short), (102, None), (103, "")], "item_id long, text string")
    found = Counter((r.doc_id, r.item_id, r.words, r.words_equal) for r in decontamination.contaminated(docs, benchmark).collect())
    assert found == Counter([(1, 100, 30, 30), (2, 100, 30, 28), (3, 100, 15, 15), (7, 101, 4, 4), (1, 100, 30, 30)])
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [4, 5, 6, 8]
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()


def test_an_excerpt_from_the_middle_of_an_item_is_found_between_other_documents(spark):
    item = sentence(71, 50)
    texts = [sentence(72, 100), " ".join(item.split()[15:35]), sentence(73, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(100, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert [tuple(r) for r in found] == [(1, 100, 0, 20, 20)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [0, 2]


@pytest.mark.parametrize("words", range(6, 18))
def test_no_allowed_replacement_hides_a_short_item(words):
    item = [f"w{i}" for i in range(words)]
    texts = [" ".join("x" if i in gone else w for i, w in enumerate(item)) for gone in combinations(range(words), words // 5)]
    found = decontamination._matches(decontamination.SeedIndex([(1, " ".join(item))]), texts, 0, 13, 80)
    assert [(r[0], r[3]) for r in found] == [(i, words) for i in range(len(texts))]


def stretches(text, item, percent=80, min_words=13):
    """The longest counting stretch (first word, words, equal words) along any offset between the two lists of words."""
    best = None
    for offset in range(1 - len(item), len(text)):
        low, high = max(offset, 0), min(offset + len(item), len(text))
        same = [text[i] == item[i - offset] for i in range(low, high)]
        whole = len(same) == len(item) and 100 * sum(same) >= (100 if len(item) < 6 else percent) * len(item)
        own = [(len(same), -low, sum(same))] if whole else [
            (b - a, -low - a, sum(same[a:b])) for a in range(len(same)) for b in range(a + min_words, len(same) + 1)
            if same[a] and same[b - 1] and 100 * sum(same[a:b]) >= percent * (b - a)]
        best = max([*own, *([best] if best else [])], default=None)
    return best and (-best[1], best[0], best[2])


@pytest.mark.parametrize("seed", range(4))
def test_leaks_equal_a_comparison_along_all_offsets(seed):
    pick = random.Random(seed)
    items = [[f"w{pick.randrange(3000)}" for _ in range(n)] for n in (1, 3, 5, 6, 9, 12, 13, 20, 40)]
    texts = []
    for _ in range(60):
        item = pick.choice(items)
        a = pick.randrange(len(item))
        part = [w if pick.random() > 0.1 else "x" for w in item[a * (pick.random() < 0.5):][:pick.choice([12, 14, 50])]]
        texts.append([f"v{pick.randrange(99)}" for _ in range(pick.randrange(9))] + part + ["y"] * pick.randrange(9))
    index = decontamination.SeedIndex([(n, " ".join(item)) for n, item in enumerate(items)])
    found = {(d, i): rest for d, i, *rest in decontamination._matches(index, [" ".join(t) for t in texts], 0, 13, 80)}
    want = {(d, i): list(best) for d, text in enumerate(texts) for i, item in enumerate(items) if (best := stretches(text, item))}
    assert found == want


def test_a_phrase_of_many_items_is_no_leak():
    phrase = [f"p{i}" for i in range(12)]
    items = [(n, " ".join([f"a{n}", f"b{n}", *phrase, f"c{n}", f"d{n}"])) for n in range(4000)]
    index = decontamination.SeedIndex(items)
    texts = [" ".join(["before", *phrase, "after it"])] * 20 + [items[7][1]]
    assert decontamination._matches(index, texts, 0, 13, 80) == [(20, 7, 0, 16, 16)]


def test_special_tokens_are_only_those_written_as_such(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["end <|ENDOFTEXT|> Of", "a<|endoftext|>b", "<|EndOfText|>\n<|endoftext|>", "Plain TEXT."]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    want = {n: [*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for n, t in enumerate(texts)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want


def test_held_out_documents_get_their_language(spark):
    docs = table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text", "lang")
    learned = language.fit_dictionaries(docs.where("doc_id % 3 != 0"))
    found = language.identify(docs.where("doc_id % 3 = 0"), learned)
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 300 and right > 0.97


def test_texts_of_unlearned_languages_are_rejected_and_clean_ones_stay(spark):
    docs = table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text", "lang")
    learned = language.fit_dictionaries(docs.where("doc_id % 3 != 0"))
    found = language.identify(docs.where("doc_id % 3 = 0 and length(text) >= 100"), learned)
    assert found.count() > 300 and found.where("not accepted").count() == 0
    pick = random.Random(1)
    letters = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(300))
               for _ in range(20)]
    # Italian and Dutch, written for this test.
    foreign = [
        "Il governo ha annunciato ieri una nuova legge che riguarda le scuole e gli ospedali del paese, ma molti cittadini non "
        "sono ancora convinti che questa scelta sia davvero la migliore per tutti quelli che lavorano nelle grandi città. Dopo la "
        "riunione il ministro ha detto che i lavori cominceranno il prossimo anno e che ogni regione potrà decidere come usare i "
        "soldi.",
        "De regering heeft gisteren een nieuwe wet aangekondigd over scholen en ziekenhuizen in het land, maar veel burgers zijn "
        "er nog niet van overtuigd dat deze keuze echt de beste is voor iedereen die in de grote steden werkt. Na de vergadering "
        "zei de minister dat het werk volgend jaar begint en dat elke regio zelf mag bepalen hoe het geld wordt gebruikt.",
    ]
    others = spark.createDataFrame([(t,) for t in foreign + letters], "text string")
    assert [r.text for r in language.identify(others, learned).where("accepted").collect()] == []


def test_languages_of_odd_rows(odd_docs):
    found = language.identify(odd_docs, {"xx": sentence(1, 500).encode(), "yy": b"completely different words " * 50})
    rows = {(r.doc_id, r.text): r for r in found.collect()}
    assert {rows[k].lang_pred for k in ((1, None), (2, ""), (3, " \n\t\n"))} == {"und"}
    assert rows[4, odd_texts()[3][1]].lang_pred == "xx" and all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in language.identify(odd_docs, {}).collect()} == {"und"}


def test_shards_are_even_and_few_rows_move():
    names = [f"n{i}" for i in range(20)]
    before, after = (sharding.lookup_table(s, 2003) for s in (names, names[:-1]))
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert ((before != after) & (before != 19)).mean() < 0.1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 2000)


def test_every_row_has_a_shard(odd_docs):
    found = sharding.assign_shards(odd_docs, "doc_id", ["a", "b", "c"], 101).collect()
    assert len(found) == odd_docs.count() and {r.shard for r in found} <= {"a", "b", "c"}
    assert len({r.shard for r in found if r.doc_id == 11}) == 1


def test_empty_tables_give_empty_results(spark, no_docs):
    assert packing.pack(packing.token_pieces(no_docs)).count() == 0
    assert lines.drop_repeated_lines(no_docs).count() == 0
    assert similarity.similar_groups(no_docs).count() == 0
    assert language.fit_dictionaries(no_docs) == {}
    assert sharding.assign_shards(no_docs, "doc_id", ["a"]).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(no_docs, items).count() == 0


def test_free_memory_goes_back_when_a_task_has_read_its_rows():
    def held() -> int:
        with open("/proc/self/statm", encoding="ascii") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [np.ones(8_000) for _ in range(4_000)]
    rows = in_slices(iter([pa.record_batch([[1, 2, 3]], ["n"])]), 2)
    assert next(rows).num_rows == 2
    # The last block lies behind the others, which keeps their memory from going back by itself.
    last = blocks.pop()
    blocks.clear()
    before = held()
    assert [r.num_rows for r in rows] == [1]
    assert before - held() > 100_000_000
    assert last.all()
