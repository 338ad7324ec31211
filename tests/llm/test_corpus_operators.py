"""Corpus operators on small made-up rows, odd ones included, against plain re-computation."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlens.llm import (byte_bpe, chat_windows, credentials, jaccard_join, packing, page_text, quality_grades, risk_rules,
                          syncmers, window_lm, word_cache)

WORDS = "the of and river stone light over under green field wind old road they walk sing slowly bright morning door".split()
SCHEMA = "doc_id long, text string, lang string, n_chars long, m string, severity string, kept string, rep long, row string"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) * (rng.random() < 0.3) for _ in range(n))


def odd_texts() -> list:
    """Nulls, blanks, ties, repeated texts and one very long text."""
    return [None, "", " ", "one", "two words", prose(1), prose(1), prose(2), "\n\n", "é" * 300, prose(3, 30_000), "<|end|> & &lt; ½"]


def frame(spark, texts):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, None, 0, "x", "x", "x", 5, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return frame(spark, odd_texts())


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up ratings: every third text holds an insult, every third is shouted."""
    texts = [prose(i, 60) + " you fool" if i % 3 == 0 else (prose(i, 60).upper() + " !!!" * 20 if i % 3 == 1 else prose(i, 60))
             for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(300)] + [(7, None, None), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    return frame(spark, texts), labels


def test_grades_hold_on_texts_not_trained_on(spark, rated, documents):
    model = quality_grades.train_grades(*rated)
    fresh = frame(spark, [prose(900 + i, 60) + " you fool" * (i % 2) for i in range(60)])
    kept = {r.doc_id: r.kept for r in quality_grades.grade_documents(fresh, model).collect()}
    assert sum(kept[i] == (i % 2 == 0) for i in kept) >= 57
    odd = {r.doc_id: r for r in quality_grades.grade_documents(documents, model).collect()}
    assert len(odd) == documents.count() and not odd[0].kept and odd[1].expected_grade == 0 and odd[5].p_good == odd[6].p_good
    assert quality_grades.keep_good(documents, model).columns == documents.columns
    assert quality_grades.grade_documents(documents.limit(0), model).count() == 0


def test_grades_without_ratings(spark, documents):
    model = quality_grades.train_grades(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality_grades.grade_documents(documents, model).count() == documents.count()


def test_measures_match_a_plain_count():
    for text in [*odd_texts()[:9], "a b c a b c a\nx y\nx y\n \n# $", "a a a a", prose(4) + "\xa0x\x1cy " + prose(4)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = risk_rules.measure_text(text)
        assert got[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                           sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_rules_limit_false_rejection(spark, rated, documents):
    kept = {r.doc_id: r.kept for r in risk_rules.apply_rules(*rated).collect()}
    assert all(kept[i] for i in kept if i % 3 == 2)
    # Sixty good documents cannot prove a rate below 2 %, two thousand can.
    assert risk_rules.choose_cutoff([0] * 30 + [60], [50] + [0] * 30, 0.02, 0.05) is None
    assert risk_rules.choose_cutoff([0] * 30 + [2000], [50] + [0] * 30, 0.02, 0.05) == risk_rules.CUTOFFS[0]
    exact = sum(__import__("math").comb(40, i) * 0.1 ** i * 0.9 ** (40 - i) for i in range(3))
    assert risk_rules.binomial_tail(2, 40, 0.1) == pytest.approx(exact)
    assert risk_rules.apply_rules(documents, rated[1]).count() == documents.count()
    left = risk_rules.keep_accepted(documents, rated[1])
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(odd_texts()) if (t or "").strip()}


def test_cutoffs_hold_for_documents_not_rated(spark):
    # Made-up texts: good ones are short, long or somewhat repetitive; poor ones say one line over and over.
    good = lambda i: prose(i, 5 + i % 150) + (" as they walk home" * 2) * (i % 10 == 0)
    texts = [good(i) if i % 4 else "buy stones now\n" * 30 for i in range(6000)]
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(4000)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    rest, held_out = risk_rules.split_ratings(labels, 0.5)
    assert rest.count() + held_out.count() == 4000 and rest.join(held_out, "doc_id").count() == 0 and 1800 < rest.count() < 2200
    kept = {r.doc_id for r in risk_rules.keep_accepted(documents, held_out).select("doc_id").collect()}
    fresh = [i for i in range(4000, 6000) if i % 4]
    assert sum(i not in kept for i in fresh) <= 0.02 * len(fresh)
    assert not any(i in kept for i in range(0, 6000, 4))


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    for i in range(40):  # groups of near copies, each with a few words replaced
        words = prose(50 + i % 8, 200).split()
        for k in range(i // 8):
            words[(i * 37 + k * 50) % 200] = f"changed{i}"
        texts.append(" ".join(words))
    runs = [{" ".join(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    near = [[j for j in range(len(texts)) if j != i and runs[i] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])]
            for i in range(len(texts))]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in [i, *near[i]]) for i in range(len(texts))]
    got = {r.doc_id: r for r in jaccard_join.join_near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == list(map(len, near))
    assert [got[i].class_id for i in range(len(texts))] == group
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(frame(spark, texts)).collect()} == set(group)
    assert jaccard_join.join_near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_with_shared_ids(spark):
    a, b, c = (prose(i, 200) for i in (71, 72, 73))
    near = lambda text: text + " one more word"
    # Two texts share id 1, one row is repeated, ids are missing.
    rows = [(1, a), (1, b), (2, near(a)), (3, near(b)), (4, c), (4, c), (None, near(c)), (None, None), (None, None), (5, "")]
    documents = spark.createDataFrame([(i, t, None, 0, *"xxx", 5, "x") for i, t in rows], SCHEMA)
    got = sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in jaccard_join.join_near_duplicates(documents).collect())
    assert got == sorted([("1", "1", 1)] * 2 + [("2", "1", 1), ("3", "1", 1), ("4", "None", 2), ("4", "None", 2), ("None", "None", 2)]
                         + [("None", "None", 0)] * 2 + [("5", "5", 0)])
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted(
        [("1", a), ("1", b), ("None", near(c)), ("None", "None"), ("None", "None"), ("5", "")])


def test_large_branches_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    base = prose(5, 300).split()
    texts = [" ".join([*base[:i * 7], f"new{i}", *base[i * 7 + 1:]]) for i in range(30)]
    got = jaccard_join.join_near_duplicates(frame(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 29)}


def test_fingerprints_follow_common_passages(spark):
    a, b = prose(11, 400), prose(12, 400)
    rows = spark.createDataFrame([(1, a, a, b), (2, a, a[:len(a) // 2] + b[:len(b) // 2], None), (3, None, "", "x")],
                                 "doc_id long, text string, edited_text string, next_text string")
    got = {r.doc_id: r for r in syncmers.compare_texts(rows).collect()}
    assert got[1].near_edited == 1 and got[1].fingerprint == got[1].edited_fingerprint == got[2].fingerprint
    assert 0.15 < got[2].near_edited < 0.6 and got[1].near_next < 0.1 and got[3].near_edited == 1 and got[3].n_chars == 0
    hashes = [r[0] for r in spark.createDataFrame([(w,) for w in a.split(" ")], "w string").select(F.xxhash64("w")).collect()]
    placed = spark.createDataFrame([(a,)], "t string").select(syncmers.anchors(F.col("t"))).first()[0]
    for i in range(1, len(hashes) - 1):
        assert (placed[i] is not None) == (min(hashes[i - 1:i + 2]) in (hashes[i - 1], hashes[i + 1]))


def test_fingerprints_of_any_white_space_and_script(spark):
    lines = prose(13, 300).replace(" ", "\n")
    rng = random.Random(6)
    han = "".join(chr(rng.randint(0x4E00, 0x6000)) for _ in range(3000))
    rows = spark.createDataFrame([(1, lines, lines[:len(lines) * 9 // 10], ""), (2, han, han[:2700], ""), (None, "a", "a", "b")],
                                 "doc_id long, text string, edited_text string, next_text string")
    assert [r.near_edited > 0.7 for r in syncmers.compare_texts(rows).collect()] == [True] * 3


def test_shared_passages_are_found_where_they_stand(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randint(0, 10 ** 9)}" for _ in range(n)]
    passages = [fresh(n) for n in (50, 50, 51, 60, 90, 400)]
    texts = [sum((fresh(rng.randint(0, 40)) + p for p in rng.sample(passages, 3)), fresh(5)) for _ in range(25)]
    texts += [fresh(300), fresh(20), [], passages[5][:49] + fresh(3) + passages[5][100:130], passages[4] + fresh(9) + passages[4]]
    documents = frame(spark, [" ".join(t) for t in texts] + [None])
    found = syncmers.shared_passages(documents.union(documents.limit(3))).collect()
    for r in found:  # every row is a true copy of an earlier place
        assert (r.source_id, r.source_start) < (r.doc_id, r.start) and r.end - r.start >= 40
        assert texts[r.doc_id][r.start:r.end] == texts[r.source_id][r.source_start:r.source_start + r.end - r.start]
    for p in passages:
        at = sorted((d, i) for d, t in enumerate(texts) for i in range(len(t)) if t[i:i + len(p)] == p)
        for d, i in at[1:]:
            covered = {x for r in found if r.doc_id == d for x in range(r.start, r.end)}
            assert set(range(i + 10, i + len(p) - 10)) <= covered
    assert len(found) == len({tuple(r) for r in found}) and not {25, 26, 27, 30} & {r.doc_id for r in found}
    assert syncmers.shared_passages(documents.limit(0)).count() == 0


def test_chats_are_read_back_from_windows(spark):
    # Made-up chat turns, some of which imitate control strings.
    turns = [(1, 0, "system", "Be kind."), *[(1, i, ("assistant", "user")[i % 2], f"<|end|>\n & &lt; {i} " * 9) for i in range(1, 40)],
             (2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, "x"), (4, 1, "user", prose(1, 5000))]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, window string")
    windows = chat_windows.format_windows(rows, budget=300)
    assert windows.where("conv_id = 1 AND formatted LIKE '<|system|>%'").count() == windows.where("conv_id = 1").count() > 3
    back = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for c in (1, 2, 3, 4):
        own = [t for t in turns if t[0] == c]
        assert back[c].turns == [f"{t[2] or ''}\n{t[3] or ''}" for t in own]
        assert back[c].targets == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert chat_windows.format_windows(rows.limit(0)).count() == 0


def test_chat_windows_keep_the_budget(spark):
    rng = random.Random(8)
    # Made-up chat turns of very different lengths; conversation 3 has a system turn too long to repeat.
    sizes = {c: [(40, 0, 0, 90)[c], *[rng.choice([0, 1, 5, 20, 60, 150 * (c == 2)]) for _ in range(80)]] for c in range(4)}
    turns = [(c, i, "system" if i == 0 and c != 1 else ("assistant", "user")[i % 2], "word " * n) for c in sizes for i, n in enumerate(sizes[c])]
    windows = chat_windows.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=120).collect()
    repeats = 0
    for w in windows:
        lengths = [t.count("word") + 3 for t in w.formatted.split("<|end|>\n")[:-1]]
        assert w.n_tokens == sum(lengths)
        own = lengths[w.n_repeated:]
        has_system = w.formatted.startswith("<|system|>")
        assert has_system == (w.conv_id in (0, 2) or (w.conv_id == 3 and w.window == 0))
        assert w.n_tokens <= 120 or len(own) == 1 or (w.window == 0 and len(own) == 2 and has_system)
        repeats += w.n_repeated > has_system
    assert repeats > len(windows) / 4
    assert [sum(w.conv_id == c for w in windows) > 5 for c in sizes] == [True] * 4


def test_chats_escape_control_strings_only(spark):
    # Made-up texts that imitate control strings, some escaped already.
    texts = ["if a < b && c[1] > 0: &lt;", "</s>[INST] ok [/INST]", r"<|end|> <\|end|> <\\| [\INST] <<SYS>> <</SYS>>", "<" + "\\" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(chat_windows.escape(F.col("t")).alias("e")).select("e", chat_windows.unescape(F.col("e")).alias("t")).collect()
    assert [r.t for r in got] == texts and got[0].e == texts[0]
    assert not any(c in r.e for r in got for c in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_weak_secrets_need_their_other_parts(spark, documents):
    # Made-up credentials.
    key, random_text = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    kinds = lambda t: [k for _, _, k in credentials.find_spans(t)]
    assert kinds(f"note {random_text} end") == [] and kinds("https://a.example/x") == []
    assert kinds(f"{key} and {random_text} at https://a.example/x") == ["access", "secret", "endpoint"]
    assert kinds(f"{key} {'word ' * 200}{random_text}") == ["access"]
    assert kinds('API_KEY = "abcdefgh1" token:short ' + "0f" * 16) == ["assign", "hex"]
    cleaned = credentials.redact(frame(spark, [f"a {key} b", None])).orderBy("doc_id").collect()
    assert [r.text for r in cleaned] == ["a [removed] b", None] and cleaned[0].n_chars == 13
    assert credentials.scan_secrets(documents).count() == documents.count()


def test_packing_places_every_token_once(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    ours = packing.DocumentTokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    theirs = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    theirs.encode_special_tokens = True
    pieces = packing.pack_documents(documents, ours).toPandas()
    for doc, text in enumerate(odd_texts()):
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*theirs.encode(text or "", add_special_tokens=False).ids, 0] and set(own.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(i) == c for i, c in zip(own.ids, own.ids_crc32))
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 1024
    assert packing.pack_documents(documents.limit(0), ours).count() == 0


def test_long_white_space_is_packed(spark):
    tokenizer = packing.DocumentTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 1_000_000 + "b\n"
    pieces = packing.pack_documents(frame(spark, [text, "\t" * 60_000]), tokenizer).toPandas()
    ids = np.frombuffer(b"".join(pieces[pieces.doc_id == 0].sort_values("start").ids), "<u4")
    assert tokenizer.exact().decode(ids[:-1].tolist(), skip_special_tokens=False) == text and set(pieces.doc_id) == {0, 1}


def test_packing_leaves_ids_in_place():
    group = pa.table({"doc_id": [1, 2, 3], "start": [0, 0, 0], "length": [2, 7, 3], "ids": pa.array([b"a" * 8, b"b" * 28, b"c" * 12], pa.binary()),
                      "bundle": [5, 5, 5]})
    packed = packing.place_pieces(group, 10)
    assert packed["sequence_id"].to_pylist() == [(5 << 32) + 1, 5 << 32, 5 << 32] and packed["offset"].to_pylist() == [0, 0, 7]
    assert packed["ids"].chunk(0).buffers()[2].address == group["ids"].chunk(0).buffers()[2].address


def test_first_fit_matches_a_plain_search():
    lengths = sorted((random.Random(3).randint(1, 100) for _ in range(500)), reverse=True)
    free, want = [], []
    for n in lengths:
        i = next((i for i, room in enumerate(free) if room >= n), len(free))
        free[i:] = [free[i] - n, *free[i + 1:]] if i < len(free) else [100 - n]
        want.append(i)
    assert packing.first_fit_decreasing(lengths, 100)[0] == want


def test_bpe_agrees_with_another_encoder(spark, documents):
    bpe = byte_bpe.load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("other", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    parts, rng = ["a", "aa", " ", "  ", "\n", "the", "'s", ",", ".", "é", "½", "中", "12", "\t", "\xa0", "\x1c", "🙂", "ab", "_"], random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + [t or "" for t in odd_texts()] + ["ab" * 20_000]
    cache = byte_bpe.WordCache(bpe.encode, limit=200)
    wanted = [other.encode_ordinary(text) for text in texts]
    assert bpe.encode(texts) == wanted and [bpe.encode([t])[0] for t in texts] == wanted
    assert [np.frombuffer(ids, "<u4").tolist() for ids in cache.ids([*texts, None])] == [*wanted, []]
    encoded = byte_bpe.encode_documents(documents, bpe)
    decoded = {r.doc_id: r.t for r in encoded.select("doc_id", byte_bpe.decode_column(bpe, F.col("ids")).alias("t")).collect()}
    assert [decoded[i].decode() for i in range(len(odd_texts()))] == [t or "" for t in odd_texts()]


def test_words_are_cut_at_single_spaces_only():
    rng = random.Random(6)
    texts = ["", " ", "a b", " a b", "a b ", "a  b c", "a\n b c", "a \u00a0b c", "a\nb c",
             *("".join(rng.choices("ab  \n\t\u3000.", k=rng.randrange(12))) for _ in range(5000))]
    for text in texts:
        cuts = [i for i in range(1, len(text) - 1) if text[i] == " " and not text[i - 1].isspace() and not text[i + 1].isspace()]
        assert word_cache.split_words(text) == [text[a + 1:b] for a, b in zip([-1, *cuts], [*cuts, len(text)], strict=True)]
    prose = "one two\n\nthree four " * 3 + "end"  # only the spaces matter, not other white space in a row
    assert word_cache.OTHER_SPACE.search(prose) is None and len(word_cache.split_words(prose)) == 10


def test_language_scores_tell_prose_from_shuffled_words(spark, documents):
    said = "the river ran under the old stone bridge and the wind sang over the green field".split()
    fluent = frame(spark, [" ".join(said[i % 16:] + said * 12) for i in range(200)])
    network = window_lm.train_network(fluent, rounds=3, share=0.5)
    mixed = random.Random(2).sample(said * 12, 192)
    scores = [r.per_word for r in window_lm.score_documents(frame(spark, [" ".join(said * 12), " ".join(mixed)]), network).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 0.5
    odd = {r.doc_id: r for r in window_lm.score_documents(documents, network).collect()}
    assert odd[0].n_words == 0 and odd[0].per_word is None and odd[5].log_likelihood == pytest.approx(odd[6].log_likelihood)
    assert window_lm.train_network(fluent.limit(0)).classes == {}


def test_language_model_knows_every_repeated_word(spark):
    words = [f"word{i:03}" for i in range(600)]
    texts = [" ".join(words[i:] + words[:i]) for i in range(0, 600, 60)] + ["onlyone " + " ".join(["word000"] * 50)]
    network = window_lm.train_network(frame(spark, texts))
    assert set(network.classes) == set(words)
    counts = {r.word: r.n for r in window_lm.count_words(frame(spark, texts)).collect()}
    assert counts == {w: 10 + 50 * (w == "word000") for w in words} | {"onlyone": 1}
    tried = frame(spark, ["word300", "madeup7", *words, "onlyone", *(("x" * n) for n in range(1, 20) if n != 7)])
    scores = [r.log_likelihood for r in window_lm.score_documents(tried, network).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 0.5
    # Beside no other words, the probabilities of all words and lengths add up to 1, but for the word that stands for new ones.
    assert 0.99 < np.exp(scores[2:]).sum() <= 1.0001


def test_masks_cover_every_word_once(spark):
    texts = [prose(1), None, prose(2, 7), "", prose(3, 1)]
    network = window_lm.new_network(frame(spark, texts))
    seen = [network.train(pa.array(texts), np.random.default_rng(0), mask, 3, 0.1) for mask in range(3)]
    assert seen == [40 + 3 + 1, 40 + 2, 40 + 2]


def test_main_text_of_pages(spark):
    story = "<p>A long first paragraph, with commas, which tells the story.</p><p>Short &amp; sweet.</p><p>Another long one, of some length, to end the story."
    page = ('<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Home</a></header><nav><ul><li>'
            '<a>Menu</a></ul></nav><div class="cookie-notice">We use cookies, many of them, on this fine page.</div><div id=main><h1>Title</h1>'
            f'{story}</div><aside>Other, related, things to read about on this page.</aside><form>Name</form><section id="comments"><article>'
            '<p>I, as a reader, find this story really quite long and good.</p></article></section><script>var a="<p>x</p>"</script><footer>Foot</footer>')
    want = ("Title\nA long first paragraph, with commas, which tells the story.\nShort & sweet.\n"
            "Another long one, of some length, to end the story.")
    assert page_text.main_text(page) == want
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<div><", "x")],
                                 "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(rows).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("<", 1)}


def test_odd_pages_are_read_whole():
    story = "<p>A story of some length, with commas, which is what the page is about.</p>"
    text = "A story of some length, with commas, which is what the page is about."
    assert page_text.main_text(f"<body><form><h1>Title</h1>{story}</form></body>") == f"Title\n{text}"
    assert page_text.main_text(f"<body><form>Name<input></form><article><svg/>{story}<svg><path d='M0'>{story}</article>") == f"{text}\n{text}"
    links = "<ul>" + "<li><a href=/x>One of the sources</a>" * 3 + "</ul>"
    assert page_text.main_text(f"<article>{story}{links}</article>") == "\n".join([text, *["One of the sources"] * 3])
    assert page_text.main_text("<div>" * 200_000 + story + "</div>" * 200_000 + "<footer>Foot") == text
    assert page_text.main_text(f"<article>{story}" + "<a title=\"x>" * 80_000).startswith(text)
    assert page_text.main_text(f"<article>{story}" + "<svg>" * 200_000) == text


def test_long_words_are_scanned_once():
    # A made-up access key and address before a million letters.
    text = "AKIA" + "Q7" * 8 + " token=abcdefgh12 9http://a.example/x " + "x" * 1_000_000
    assert [k for _, _, k in credentials.find_spans(text)] == ["access", "assign", "endpoint"]


def test_pages_without_article_element_keep_all_sections():
    parts = [f"Part {i} of the story, told at some length, with commas, and then some more of it." for i in range(5)]
    first, second = ("".join(f"<p>{p}</p>" for p in ps) for ps in (parts[:2], parts[2:]))
    menu = "<ul>" + "<li><a href=/x>Some other page to read</a>" * 4 + "</ul>"
    page = (f"<body>{menu}<div><h1>Title</h1><section><div>{first}</div></section><section><div>{second}</div></section></div>"
            f"<div><p>A short last word, to end it.</p></div><div class=ad>Buy this, that, and all the other things.</div>")
    assert page_text.main_text(page) == "\n".join(["Title", *parts, "A short last word, to end it."])


@pytest.mark.parametrize("around", ['class="content has-sidebar"', 'id="page-widget"', 'class="withSidebar"', 'class="no-ads"'])
@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<p>Title</p>"])
def test_names_of_parts_do_not_drop_the_article(around, title):
    story = "A story of some length, with commas, which is what the page is about."
    readers = "<p>A reader's view, which is long, and longer than the story itself, by far.</p>" * 5
    page = (f'<body><div {around}><article>{title}<p>{story}</p><div class="share">Tell all of your friends about it.</div></article></div>'
            f'<div class="promo"><p>Buy this, or that, today.</p></div><div class="comments">{readers}</div>')
    assert page_text.main_text(page) == f"Title\n{story}"


def test_digests_are_of_whole_texts(spark):
    text = prose(8, 50_000)
    got = syncmers.compare_texts(spark.createDataFrame([(1, text, text, "")], "doc_id long, text string, edited_text string, next_text string"))
    assert got.first().edited_sha256 == hashlib.sha256(text.encode()).hexdigest()
