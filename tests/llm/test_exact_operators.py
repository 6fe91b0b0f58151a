"""Operators with one right answer, against brute force on small made-up texts."""

import os
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brickwork.llm import chat, decontamination, line_dedup, packing, simhash, surrogates, token_counts
from brickwork.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, score double, value string"
ODD = ["", None, " ", "  a  b ", "a\n b \n\nc", "x<|endoftext|> y <|endoftext|>", "é́ ı İ ΑΣ Σ", "a\x1cb \x1c c", "it's  we'll, 12 ²³.  x y. ", "漢字 かな" * 50, "Wow!!, so. _, yes", "word, word. " * 3000]


def docs_of(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "kept") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return pytest.importorskip("tokenizers")


def test_token_counts_equal_the_tokenizer(spark, tokenizers):
    tok = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs_of(spark, ODD)).collect()}
    assert got == {i: (len((t or "").encode()), len(tok.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}
    assert token_counts.count_tokens(docs_of(spark, []).limit(0)).count() == 0


def test_packing_holds_every_id_once(spark, tokenizers):
    tok = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD + ["copy of one text"] * 40
    rows = packing.pack(docs_of(spark, texts)).collect()
    for i, t in enumerate(texts):
        ids, at = tok.encode(t or "", add_special_tokens=False).ids + [1], 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            piece = ids[r.start : r.start + r.length]
            assert r.start == at and r.doc_tokens == len(ids) and zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.WINDOW
    assert packing.pack(docs_of(spark, []).limit(0)).count() == 0


def test_packing_wastes_little_of_mixed_lengths():
    lengths = np.random.default_rng(0).exponential(700, 20_000).astype(int) % packing.WINDOW + 1
    counts = np.bincount(lengths, minlength=packing.WINDOW + 1)
    plan = packing.plan_sequences(counts)
    assert plan.padding < 0.002 * (counts * np.arange(len(counts))).sum()


def words(t):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())


def test_decontamination_equals_a_search_of_all_places(spark):
    rng = np.random.default_rng(6)

    def text(n):
        return " ".join(rng.choice(["a", "B", "c1", "é"], n)) + rng.choice(["", ".", "\n"])

    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(0, 25, 60))]
    texts = [text(int(n)) for n in rng.integers(0, 60, 150)] + [None, "", text(40_000)] + [items[k][1] + " x " + items[k + 1][1] for k in range(0, 60, 2)]
    windows = {}
    for name, item in items:
        w = words(item)
        for at in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(str(name))
    expected = {}
    for i, t in enumerate(texts):
        w, hit, names = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    names |= windows[tuple(w[at : at + n])]
        expected[i] = (len(w), len(hit), sorted(names))
    found = decontamination.find_hits(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "n_words", decontamination.words_hit("spans").alias("n"), "items").collect()
    assert {r.doc_id: (r.n_words, r.n, r.items) for r in got} == expected


def test_columns_may_have_any_name(spark):
    names = ["hit_id", "hit_all", "hit_spans", "n_words", "items"]
    docs = spark.createDataFrame([(0, "one two three", *"vwxyz"), (1, "four", *"vwxyz")], ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    kept = decontamination.remove_hits(docs, spark.createDataFrame([(0, "two")], "item_id long, text string"))
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(0, "one three", *"vwxyz"), (1, "four", *"vwxyz")}


def test_decontamination_finds_and_removes_windows(spark):
    texts = ["One two THREE four five six seven eight nine ten eleven", None, "", "x short item, y", "...short item short item?", "clean É text."]
    items = [(7, "two three four five six seven eight nine ten eleven"), (10, "Short item"), (9, "short"), (8, None), (None, "clean")]
    docs, benchmark = docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    hits = decontamination.find_hits(docs, benchmark).select("doc_id", "n_words", decontamination.words_hit("spans").alias("n"), "items")
    assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in hits.collect()} == {
        0: (11, 10, ["7"]), 1: (0, 0, []), 2: (0, 0, []), 3: (4, 2, ["10", "9"]), 4: (4, 4, ["10", "9"]), 5: (3, 0, []),
    }
    left = {r.doc_id: r.text for r in decontamination.remove_hits(docs, benchmark).collect()}
    assert left == {0: "One ", 1: None, 2: "", 3: "x y", 5: "clean É text."}
    assert decontamination.find_hits(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 300)) for _ in range(12)]
    texts = [None, "", "a b"] + [b.replace(b.split()[k], "other", 1) for b in base for k in range(9)] + base
    got = simhash.near_duplicates(docs_of(spark, texts)).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in got}
    root = {i: i for i in bits}
    for _ in range(len(bits)):
        moved = {i: min(root[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
        if moved == root:
            break
        root = moved
    assert {r.doc_id: r.component_id for r in got} == root
    assert bits[0] == bits[1] == 0


def test_one_row_of_each_group_stays(spark):
    rng = np.random.default_rng(5)
    a, b, c, d = (" ".join(f"w{x}" for x in rng.integers(0, 5000, 300)) for _ in range(4))
    rows = [(5, a), (5, a), (5, b), (6, a), (None, a), (None, c), (None, c), (None, d), (7, d), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for given, want in ((docs, [(5, a), (5, b), (None, c), (7, d), (8, None)]), (docs.where("doc_id > 5"), [(6, a), (7, d), (8, None)])):
        got = corpus_pipeline.keep_one_of_each_group(spark, given, "").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_bit_planes_agree_with_popcount():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 62, 5, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)))
    planes = simhash.bit_planes(values)
    for radius in range(5):
        for v in values[:20]:
            assert simhash.near(int(v), planes, len(values), radius).tolist() == np.flatnonzero(np.bitwise_count(values ^ v) <= radius).tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


@pytest.mark.parametrize("tile", [line_dedup.TILE, 8])
def test_line_dedup_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(line_dedup, "TILE", tile)
    rng = np.random.default_rng(2)
    line = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 400, n))
    base = [line(n) for n in (5, 8, 30, 60, 60)]
    # Made-up near copies: one or a few words changed at either end.
    texts = [None, "", "\n".join(base)] + ["\n".join([line(20), "short one", b + " tail", "new " + b, b, b[: len(b) // 2]]) for b in base for _ in range(6)]

    # Many near copies of one line, some of them too different.
    texts += [base[3].replace(" w", f" v{k} w", k % 4 + 1) if k % 2 else " ".join([*base[4].split()[k % 12 :], f"end{k}"]) for k in range(50)]

    def tokens(x):
        w = x.lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    seen, want = [], {}
    for i, t in enumerate(texts):
        kept = []
        for x in (t or "").split("\n"):
            own = tokens(x)
            if not own or not any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in seen):
                kept.append(x)
            if own:
                seen.append(own)
        want[i] = None if t is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeats(docs_of(spark, texts)).collect()} == want


@pytest.mark.parametrize("slots", [1, 4, 1 << 16])
def test_every_token_set_counts_as_new_once(slots):
    rng = np.random.default_rng(5)
    seen, met = ~np.arange(slots), set()
    for _ in range(50):
        whole = rng.integers(-20, 20, 30)
        new = line_dedup.unseen(whole, seen)
        for w, fresh in zip(whole.tolist(), new.tolist(), strict=True):
            assert fresh or w in met
            met.add(w)
    # With a slot for each, none is forgotten.
    assert slots < 40 or not line_dedup.unseen(np.array(sorted(met)), seen).any()


@pytest.mark.parametrize("first", [0, None])
def test_line_dedup_keeps_the_first_line_of_repeated_rows(spark, first):
    # Made-up near copies of one line, the first of them in two equal rows.
    texts = [" ".join([*(f"w{i}" for i in range(60)), f"end{k}"]) for k in range(line_dedup.FEW + 4)]
    rows = [(first, texts[0])] * 2 + list(enumerate(texts))[1:]
    got = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == [""] * (len(texts) - 1) + [texts[0]] * 2


def test_surrogates_are_consistent_and_keep_the_format(spark):
    # All personal data here is made up for the test.
    texts = [
        "Mail Ann.Lee@mail.example.com, ann.lee@mail.example.com; call +1 (017) 555-7713; 4111 1111 1111 1111 = 4111111111111111 at 10.0.0.1",
        "Mr. John Smith met Mrs Smith; г-жа Анна Иванова", "nothing 12345 in v1.2.3 here", None, "",
    ]
    got = [r for r in surrogates.replace_personal_data(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Mail (\S+)\.com, (\S+)\.com; call \+1 \(\d{3}\) \d{3}-\d{4}; (\d{4} \d{4} \d{4} \d{4}) = (\d{16}) at (\d+\.\d+\.\d+\.\d+)", got[0].text)
    assert first and first[1].lower() == first[2] and first[3].replace(" ", "") == first[4]
    assert not re.search(r"Lee|555-7713|4111|10\.0\.0\.1", got[0].text)
    john, wife, anna = re.fullmatch(r"Mr\. (\S+ \S+) met Mrs (\S+); г-жа (\S+ \S+)", got[1].text).groups()
    assert john.split()[1] == wife and "Smith" not in john and re.fullmatch(r"[А-я]+на [А-я]+", anna)
    assert [r.text for r in got[2:]] == texts[2:] and [r.n_replaced for r in got] == [6, 3, 0, 0, 0]


def test_each_name_has_one_surrogate_of_its_own(spark):
    # Names and addresses are made up.
    rng = np.random.default_rng(12)
    names = sorted({"".join(rng.choice(list("bdfgklmnprst"), 4)).capitalize() + "ov" for _ in range(3_000)})
    texts = [f"Mr {n} met Mrs {n}. Dear Anna {n}, MR {n.upper()}!" for n in names]
    texts += [f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, attempts string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    used = set()
    for i, name in enumerate(names):
        one, two, three, four = re.fullmatch(r"Mr (\w+) met Mrs (\w+)\. Dear \w+ (\w+), MR (\w+)!", got[i].text).groups()
        assert one == two == three and four in (one.upper(), name.upper()) and got[i].attempts == "kept"
        used.add(one)
    assert len(used) == len(names) and not used & set(names)
    mails = {got[i].text for i in range(len(names), len(texts))}
    assert len(mails) == 676 and not mails & set(texts)


def test_scripts_and_formats_stay(spark):
    # Made-up people and numbers.
    texts = ["κ Παπαδόπουλος", "my name is Ann Lee, not Dear Sir", "+44 20 7946 0958", "06 12 34 56 78", "123-45-6789", "DE89 3704 0044 0532 0130 00", "on 01-02-2020 or 2020-01-02"]
    got = [r.text for r in surrogates.replace_personal_data(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"κ [Α-Ωα-ώς]+", got[0]) and re.fullmatch(r"my name is [A-Z][a-z]+ [A-Z][a-z]+, not Dear Sir", got[1]) and "Lee" not in got[1]
    shapes = [r"\+44 \d\d \d{4} \d{4}", r"\d\d( \d\d){4}", r"\d{3}-\d\d-\d{4}", r"DE\d\d( \d{4}){4} \d\d"]
    assert all(re.fullmatch(shape, text) and text != old for shape, text, old in zip(shapes, got[2:], texts[2:])) and got[6] == texts[6]


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "Ann", "hi"), (1, 2, "Bob", "ho <|im_end|>"), (1, 2, "Bob", "ho <|im_end|>"), (1, 3, "Ann", None), (2, None, None, "x"), (3, 0, "system", "alone")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.speaker): r.n_turns for r in rows} == {(1, "Ann"): 4, (1, "Bob"): 4, (2, "unknown"): 1}
    ann = next(r for r in rows if r.speaker == "Ann")
    assert ann.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=Bob\nho < |im_end|>")
    assert [ann.text[s.start : s.end] for s in ann.learned] == ["hi<|im_end|>\n", "<|im_end|>\n"]


def test_pipeline_keeps_clean_documents_whatever_their_columns(spark, data_root, scratch, tokenizers):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    made = docs.select("*", *[F.lit("kept").alias(c) for c in ("score", "repeats", "n_removed", "hit_all")])
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    made.write.parquet(f"{scratch}/documents.parquet")
    left = made
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = left.count()
        stage(spark, left, scratch).write.parquet(f"{scratch}/{k}")
        left = spark.read.parquet(f"{scratch}/{k}")
        assert left.columns == made.columns and left.where("score <> 'kept' OR repeats <> 'kept'").count() == 0
        assert 0.5 * before < left.count() <= before
    spark.read.parquet(f"{scratch}/documents.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
