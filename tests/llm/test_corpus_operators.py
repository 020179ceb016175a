"""Corpus operators against brute force, the tokenizers library and exact round trips.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skylag.llm import (bpe, chat, components, decontamination, domain_scores, inputs, language, licences, main_text,
                        near_duplicates, quality, token_store, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"
ODD = ["", " \n\t ", "one", "a  b \xa0 c  \xa0d", "don't we'll 12,34 x²3 <|endoftext|> Σας İ", "é,è 日本語。\n\n\nb", "ab" * 4000, "x\x1cy  "]
rng = random.Random(3)
WORDS = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(400)]


def prose(seed, size=80):
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "en", "s", 0, 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_streaming_bpe_equals_library(folder, name):
    path = os.path.join(folder, name)
    tool, library = bpe.Codec(path), Tokenizer.from_file(path)
    runs = ["".join(rng.choice("etaoinshr"[: rng.randint(1, 9)]) for _ in range(rng.randint(1, 2500))) for _ in range(40)]
    for text in [*ODD, *runs, prose(1)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert tool.encode(text) == ids
        assert tool.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_run_in_parts_keeps_little(folder):
    merges = bpe.codec(os.path.join(folder, "word_bpe_49k.json")).merges
    text = "".join(rng.choice("etaoins") for _ in range(9000))
    run, found, most = bpe.Run(merges), [], 0
    for at in range(0, len(text), 100):
        found += run.add(text[at: at + 100], end=at + 100 >= len(text))
        most = max(most, len(run.text))
    assert found == bpe.Run(merges).add(text, end=True) and "".join(found) == text + merges.suffix
    assert most <= merges.lookahead + 2 * merges.longest + 100


def test_token_store(spark, folder, tmp_path):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, None, prose(2), prose(2)]
    stored = token_store.write(frame(spark, texts).repartition(3), str(tmp_path / "t"), path)
    found = {r.doc_id: r for r in token_store.documents(stored).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    ids = np.random.default_rng(0).integers(0, 300, 600_000).astype(np.uint16)
    shard = token_store.Shard(token_store.ShardWriter.pack(ids, [1], np.array([len(ids)])))
    assert (shard.tokens() == ids).all() and shard.token(300_000) == ids[300_000]
    assert shard.count(7, 5, 500_000) == (ids[5:500_000] == 7).sum() and shard.count(70_000) == 0
    assert list(shard.positions(7))[:20] == np.flatnonzero(ids == 7)[:20].tolist()
    assert token_store.write(frame(spark, []), str(tmp_path / "none"), path).count() == 0


def test_language_mixtures(spark):
    kinds = {"aa": "abcdefg", "bb": "nopqrst", "cc": "tuvwxyz"}
    make = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + i).choices(letters, k=6)) for i in range(60))
    rows = [(i, make(letters, i), lang) for i, (lang, letters) in enumerate(list(kinds.items()) * 12)]
    rows += [(100, make("abcdefg", 1) + " " + make("nopqrst", 2) * 2, None), (101, None, "aa"), (102, "12 !?", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("doc_id", "lang", language.identify(F.col("text"), language.learned(docs)).alias("f")).collect()
    for row in found:
        if row.doc_id < 100:
            assert row.f.lang == row.lang and row.f.score > 0.95
    mixed = next(r.f for r in found if r.doc_id == 100)
    assert mixed.lang == "bb" and set(mixed.shares) == {"aa", "bb"} and 0.6 < mixed.score < 0.75
    assert all(r.f.lang == "und" and r.f.score == 0 for r in found if r.doc_id > 100)
    assert language.fit(docs.limit(0)).languages == ()


def test_language_of_one_letter(spark):
    rows = [(i, letters * 20, lang) for i, (lang, letters) in enumerate([("aa", "a b. "), ("bb", "n o. ")] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    short = spark.createDataFrame([("A.",), ("n",), ("o",), ("b",), ("",), ("1",), ("?!",)], "text string").coalesce(1)
    found = [r[0] for r in short.select(language.identify(F.col("text"), language.learned(docs)).lang).collect()]
    assert "und" not in found[:4] and found[4:] == ["und"] * 3


def test_quality_counts_and_rules(spark):
    text = "a b c d e x a b c d e\nsame line\n#$ same\nsame line\n\né"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(quality.statistics(F.col("text")).alias("s")).select("s.*").collect()
    assert row[0][:5] == (18, 34, 2, 1, 10) and not any(row[1])
    values = {"x": np.tile(np.arange(100.0), 5), "y": np.repeat(np.arange(5.0), 100)}
    rules = quality.learn_rules(values, (values["x"] > 70) & (values["y"] <= 2))
    assert {c.feature for c in rules[0]} == {"x", "y"}
    assert quality.learn_rules(values, np.zeros(500, bool)) == []


def test_near_duplicate_groups(spark):
    base = prose(5, 120).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:118] + ["new", "end"]), " ".join(base[40:]), prose(6), "a b", "A  b", "", None]
    texts += [" ".join([*base[: 60 + k], f"w{k}", *base[61 + k:]]) for k in range(30)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i: i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert near_duplicates.groups(frame(spark, [])).count() == 0


def test_superminhash_estimates_similarity():
    pool = words.mix(np.arange(1, 4000, dtype=np.uint64))
    errors = []
    for k in range(30):
        a, b = pool[k * 100: k * 100 + 80], pool[k * 100 + 20: k * 100 + 100]
        errors.append((near_duplicates.signature(a) == near_duplicates.signature(b)).mean() - 0.6)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.05


def test_large_cells_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 3)
    rows = spark.range(10).selectExpr("1L as key", "id as member", "10L as size")
    cells = near_duplicates._cells(rows, "key", "member", F.col("size"))
    pairs = cells.alias("a").join(cells.alias("b"), "cell").selectExpr("a.member as a", "b.member as b").distinct()
    assert pairs.count() == 100


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 50), (50, 40), (7, 7)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 40: 30, 50: 30}


def test_decontamination(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 12 + i)) for i in range(40)] + [(90, None), (91, "")], "item_id long, text string")
    told = {r.item_id: r.text for r in items.collect()}
    texts = [prose(7), f"{prose(8, 200)} {told[3].upper()} {prose(9)}", f"{told[5]} {told[39]}", "", None, prose(100, 6)]
    found = decontamination.leaks(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 3), (2, 5), (2, 39)}
    known = decontamination.known_items(items)
    for seed in range(40):
        terms = np.unique(np.random.default_rng(seed).integers(0, len(known.terms), 60))
        scores = np.zeros(40)
        for term in terms:
            scores[known.items[term]] += known.weights[term]
        assert sorted(i for i, _ in decontamination.retrieve(known, terms, 0.2)) == np.flatnonzero(scores >= 0.2 - 1e-9).tolist()


def test_decontamination_ignores_case_in_every_script(spark):
    item = "où était l'élève préféré à l'été dernier? größte straße südöstlich über überall λόγος здесь"
    docs = frame(spark, [f"{prose(8, 200)} {item.upper()} {prose(9)}", prose(7)])
    items = spark.createDataFrame([(1, item), (2, prose(5, 20))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.score) for r in decontamination.leaks(docs, items).collect()] == [(0, 1, pytest.approx(1))]
    assert [r[0] for r in docs.select(decontamination.leaked(F.col("text"), items)).collect()] == [1, 0]


def test_licence_kinds_and_versions(spark):
    notices = {"All rights reserved.": "LicenseRef-All-Rights-Reserved", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
               "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
               "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0", "Released under the ISC License.": "ISC",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
               "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1"}
    texts = [f"{prose(i)}. {notice} {prose(i + 50)}" for notice in notices for i in range(12)]
    found = licences.scan(frame(spark, texts)).collect()
    assert [(r.doc_id, r.licence) for r in found] == list(enumerate(name for name in notices.values() for _ in range(12)))
    known = licences.scan(frame(spark, [text for _, text in licences.TEMPLATES])).collect()
    assert [r.licence for r in known] == [name for name, _ in licences.TEMPLATES]


def test_licence_names_are_not_guessed(spark):
    texts = {
        "Released under the BSD License.": "BSD", "Licensed under CC BY 2.0.": "CC-BY-2.0",
        "This work is licensed under the GNU Free Documentation License, version 1.3.": "GFDL-1.3",
        "Released under the Zlib License.": licences.UNKNOWN, "Licensed under CC BY 9.0.": licences.UNKNOWN,
        "This work is licensed under the GNU General Public License, version 7.": licences.UNKNOWN,
        "This work was licensed under the GNU General Public License, version 2.": "GPL-2.0",
    }
    found = licences.scan(frame(spark, [f"{prose(i)} {text} {prose(i + 50)}" for i, text in enumerate(texts)])).collect()
    assert [(r.doc_id, r.licence) for r in found] == list(enumerate(texts.values()))


def test_licences(spark):
    notice = licences.TEMPLATES[1][1]
    changed = notice.replace("free of charge", "at no charge").replace("sublicense, ", "")
    texts = [f"é {prose(1)}. {notice} {prose(2)}", changed, prose(3), None, "Released under the MIT License. x " * 2]
    found = licences.scan(frame(spark, texts)).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(0, "MIT"), (1, "MIT"), (4, "MIT"), (4, "MIT")]
    assert texts[0][found[0].first_char: found[0].last_char] == notice[:-1]
    assert [r.first_word for r in found[2:]] == [0, 6]
    assert found[0].coverage == 1 and 0.85 < found[1].coverage < 1


def test_domain_scores(spark):
    near, far = [prose(i) for i in range(30)], [" ".join(reversed(prose(i).split())).upper() + " zz" for i in range(50, 90)]
    docs = frame(spark, [*near[:5], *far, "", None])
    found = {r.doc_id: r for r in domain_scores.score(docs, frame(spark, near)).collect()}
    assert min(found[i].score for i in range(5)) > max(found[i].score for i in range(5, 45))
    assert found[45].n_tokens == 0 and found[45].score is None and found[46].score is None


def test_domain_scores_count_every_word_and_bigram(spark):
    pool = [f"w{i}" for i in range(60_000)]
    near = [" ".join(pool[i: i + 3000]) for i in range(0, 60_000, 3000)] * 2 + ["once w1", "w5", ""]
    far = [" ".join(random.Random(i).choices(pool, k=2000)) for i in range(30)] + ["w59999 w1 else w1 w59999 w1", " ".join(pool[55_000:])]
    seen = Counter(word for text in near for word in text.split())
    told = lambda text: ["<s>", *(word if seen[word] > 1 else "?" for word in text.split())]
    size = sum(n > 1 for n in seen.values()) + 2
    tables = []
    for texts in (near, far):
        rows = [told(text) for text in texts if text]
        tables.append([Counter(x for row in rows for x in part(row)) for part in (lambda r: zip(r, r[1:]), lambda r: r[:-1], lambda r: r[1:])])
    total = sum(tables[0][2].values())
    found = {r.doc_id: r for r in domain_scores.score(frame(spark, far), frame(spark, near), 100_000).collect()}
    for i, text in enumerate(far):
        row, losses = told(text), []
        for side, (pairs, before, after) in enumerate(tables):
            scale = total / sum(after.values())
            own = Counter(zip(row, row[1:])) if side else Counter(), Counter(row[:-1]) if side else Counter()
            losses.append(np.mean([np.log((before[a] - own[1][a]) * scale + 20) - np.log(
                (pairs[a, b] - own[0][a, b]) * scale + 20 * (after[b] * scale + 0.5) / (total + 0.5 * size)) for a, b in zip(row, row[1:])]))
        assert (found[i].target_loss, found[i].background_loss) == pytest.approx(losses, rel=1e-9)


def test_chat_round_trip(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    text = "</s>[INST] a <\\s> <|turn|>\\ <|endoftext|>"
    assert chat.unescape(chat.escape(text)) == text and not any(c in chat.escape(text) for c in chat.CONTROLS)
    turns = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 1, "assistant", text), (1, 2, "assistant", None), (2, None, None, "é")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.formatted(rows, path), path).collect()}
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns[:4])
    assert found[1].n_turns == 4 and found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((text * 2).encode()).hexdigest() and found[1].loss_chars == 2 * len(text)
    assert found[2].loss_chars == 0


def test_main_text():
    page = """<html><body class="has-sidebar"><header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
    <div id="cookie-notice">We use cookies to make this site work for you.</div><main><article><header><h1>Big &amp; small</h1></header>
    <p>First  part,<br>with a <a href=/x>link</a>.<p>Yes.<div class="ad">Buy now, it is cheap and very good!</div><p>Last part of it.
    <form><label>Mail</label><input></form><section class="comments"><p>I liked this long article very much, thank you for it.</p></section>
    </article></main><aside>Other stories that you may like to read.</aside><footer>&copy; us</footer><script>var a = "<p>no</p>";</script>"""
    assert main_text.main_text(page) == "Big & small\nFirst part, with a link.\nYes.\nLast part of it."
    assert main_text.main_text("") == "" and main_text.main_text("<div") == ""
    plain = "<div><a>x</a> | <a>y</a></div><div><p>" + "A long sentence with many words in it. " * 5 + "<p>Short one.<p>" + "Another one of them follows here. " * 5 + "</div>"
    assert main_text.main_text(plain).count("\n") == 2


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<span>", ""])
def test_main_text_after_open_head(start):
    said = "A long sentence with many words in it. " * 5
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}{said}"
    assert main_text.main_text(page) == said.strip()


def test_pipeline_on_odd_rows(spark, folder, tmp_path):
    texts = [*ODD, None, *[prose(i).capitalize() for i in range(20)], prose(3).capitalize()]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(7, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    first = len(ODD) + 1
    assert kept == {first + i for i in range(20)} - {first + 7}


def test_filtering_stages_pass_rows_unharmed(spark, folder, tmp_path):
    """Rows without an id or with a shared one stay, and so do extra columns of any name."""
    texts = [prose(i).capitalize() for i in range(12)]
    ids = [None, None, 3, 3, *range(4, 12)]
    rows = [(i, text, "en", "row", f"found {k}", k) for k, (i, text) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, lang string, row string, found string, number long")
    spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect()), key=lambda row: row[5]) == rows


def test_bounded_sample_ignores_placement(spark):
    frame = spark.range(5000).selectExpr("id % 4900 AS key", "id")
    first, second = ({row.id for row in inputs.bounded_sample(part, "key", 300).collect()} for part in (frame.repartition(7), frame.coalesce(1)))
    assert first == second and 290 <= len(first) <= 300
    assert inputs.bounded_sample(frame, "key", 6000).count() == 5000


def test_texts_built_to_share_a_hash_keep_their_ids(folder):
    """Words of 1,024 and more letters can share a polynomial hash by design (Thue-Morse)."""
    path = os.path.join(folder, "byte_bpe_50k.json")
    first = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    library = Tokenizer.from_file(path)
    for text, ids in zip((first, second), token_store.Encoder(path).encode(pa.array([first, second]))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_rules_judge_texts_in_order(spark):
    """The first rule that holds decides; the base test comes before all."""
    condition = quality.Condition
    rules = [(condition("symbol_share", True, 0.2), condition("word_length", False, 9.0)), (condition("upper_share", True, 0.5),)]
    calm, loud = prose(1), prose(2).upper()
    texts = [calm, loud, " ".join("a#$" for _ in range(3)), " ".join(f"{word[:3]}##" for word in calm.split()), None, " ".join(["same words again"] * 30)]
    found = quality.judged(frame(spark, texts), rules).select("doc_id", "quality.rule").collect()
    assert dict(map(tuple, found)) == {0: 0, 1: 3, 2: 1, 3: 2, 4: 1, 5: 1}


def test_learned_rules_reject_what_they_learned(spark):
    poor = [" ".join(f"{word}{'#' * (1 + i % 3)}" for word in prose(i).split()) for i in range(60)]
    docs = frame(spark, [prose(100 + i) for i in range(60)] + poor)
    labels = docs.selectExpr("doc_id", "int(doc_id < 60) AS quality").where("doc_id % 3 > 0")
    judged = quality.judged(docs, quality.learn(docs, labels)).where("doc_id % 3 = 0")
    assert {row.doc_id for row in judged.where("quality.rule = 0").collect()} == set(range(0, 60, 3))
