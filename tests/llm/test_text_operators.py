"""Each text operator against a plain version on small rows made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Texts over few words, so passages repeat, and odd ones: null, empty, blank,
    accented, repeated rows and ids, and a long one. ``kept`` clashes with names
    that operators use."""
    rng = random.Random(4)
    vocabulary = ["alpha", "Béta", "gamma", "delta", "eps", "zeta", "eta.", "theta,", "iota", "Ñu", "x1"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = text(40)
    made = [(i, text(rng.randint(1, 90)), "en", "a", "k") for i in range(40)]
    made += [(50 + i, f"{text(5)} {shared}\n{text(i)}", "fr", "b", None) for i in range(12)]
    made += [(70, shared, "fr", "a", "k"), (71, shared, "fr", "a", "k"), (71, shared, "fr", "a", "k"),
             (72, None, None, None, None), (73, "", "en", None, "k"), (74, " \n\t", "en", "b", "k"),
             (None, shared, "fr", "b", "k"), (75, "é", None, "b", "k"), (76, text(20_000), "en", "a", "k"),
             (70, text(30), "en", "a", "k")]
    return made


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(items):
    return sorted(items, key=str)


def test_contamination_equals_brute_force_also_in_blocks(spark, rows, documents, empty):
    from dendrite.llm.decontamination import mark_contamination, without_spans

    items = [(1, " ".join(words(rows[50][1])[3:20])), (2, "Béta gamma"), (3, None), (None, "iota x1 iota"), (2, "zeta")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if item is None else str(item))
    expected = []
    for row in rows:
        w, hit, found = words(row[1]), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        expected.append((row[0], len(w), len(hit), sorted(found)))
    for block in (1 << 20, 40):  # all at once, and several passes
        marked = mark_contamination(documents, benchmark, block_bytes=block)
        got = marked.select("doc_id", "contamination.n_words", "contamination.n_hit", "contamination.item_ids")
        assert ordered(tuple(r) for r in got.collect()) == ordered(expected)
    clean = marked.select(without_spans(F.col("text"), F.col("contamination.spans")).alias("text"),
                          (F.col("contamination.n_words") - F.col("contamination.n_hit")).alias("n"))
    assert all(len(words(r["text"])) == r["n"] for r in clean.collect())
    assert mark_contamination(empty, benchmark).count() == 0
    assert mark_contamination(documents, benchmark.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_phrases_with_words_beyond_the_index_are_not_found():
    """Words up to 3 take two bits; 4 is the first that doesn't fit."""
    from dendrite.llm.phrase_index import PhraseIndex

    index = PhraseIndex(np.array([1, 2, 3, 0, 2, 3, 0]))
    low, high = index.search(np.array([[1, 4], [4, 4], [2, 3], [4, 2], [3, 5]]))
    assert (high - low).tolist() == [0, 0, 2, 0, 0]


def test_repeated_passages_equal_brute_force(rows, documents, empty):
    from dendrite.llm.repeated_passages import remove_repeats, without_repeats

    late = 1 << 62
    texts = [(late if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first = {}
    for doc, data in texts:
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(doc, first.get(data[i:i + 50], late))
    expected = []
    for (doc, data), row in zip(texts, rows):
        gone = set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone.update(range(i, i + 50))
        expected.append((row[0], len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    got = remove_repeats(documents, block_bytes=20_000).select("doc_id", "repeats.n_removed", "repeats.kept")
    assert ordered((a, b, bytes(c)) for a, b, c in got.collect()) == ordered(expected)
    assert remove_repeats(empty).count() == 0
    assert without_repeats(documents).columns == documents.columns


def test_near_duplicates_equal_brute_force(rows, documents, empty):
    from dendrite.llm.near_duplicates import keep_one_of_each, near_duplicates

    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(r[1])) else None for r in rows]
    distinct = list({s for s in sets if s})
    links = {s: {t for t in distinct if t != s and len(s & t) >= 0.8 * len(s | t)} for s in distinct}
    found = {r["key"]: r for r in near_duplicates(documents).collect()}
    keyed = documents.select("text", F.xxhash64("doc_id", "text").alias("key")).collect()
    for row in keyed:
        w = words(row["text"])
        s = frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None
        assert found[row["key"]]["n_links"] == len(links.get(s, ()))
    copies = {found[r["key"]]["class_id"] for r in keyed if r["text"] == rows[52][1]}
    assert len(copies) == 1
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    wordless = {r["key"] for r in keyed if not words(r["text"])}
    assert kept.count() == len({r["class_id"] for k, r in found.items() if k not in wordless}) + len(wordless)
    marked = documents.withColumn("_key", F.lit("mine")).withColumn("hash", F.lit("too"))
    assert {(r["_key"], r["hash"]) for r in keep_one_of_each(marked).collect()} == {("mine", "too")}
    assert near_duplicates(empty).count() == 0


def test_quality_rules_count_like_brute_force(rows, documents, empty):
    from dendrite.llm.quality_rules import apply_quality_rules

    expected = []
    for row in rows:
        text, w = row[1] or "", re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
        triples = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        covered = {j for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip()]
        expected.append((row[0], len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)))
    got = apply_quality_rules(documents).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert ordered(tuple(r) for r in got.collect()) == ordered(expected)
    assert apply_quality_rules(empty).count() == 0


def test_limits_change_smoothly_with_the_size_of_a_group(spark):
    """Sources of 199 and 200 long-worded texts, each in a language of short words."""
    from dendrite.llm.quality_rules import MEASURES, adaptive_limits

    sizes = spark.createDataFrame([("x", "a", 199, 10.0), ("x", "b", 1000, 0.0), ("y", "a", 200, 10.0),
                                   ("y", "b", 1000, 0.0)], "lang string, source string, n int, value double")
    measured = sizes.withColumn("i", F.explode(F.sequence(F.lit(1), "n"))).select(
        "lang", "source", *(F.col("value").alias(m) for m in MEASURES))
    limits = {(r["_lang"], r["_source"]): r["max_word_length"] for r in adaptive_limits(measured).collect()}
    assert 2 < limits["x", "a"] < limits["y", "a"] < limits["x", "a"] + 0.1 < 12
    assert limits["x", "b"] == 2


def test_packing_keeps_every_token_without_gaps(rows, documents, empty):
    from tokenizers import Tokenizer

    from dendrite.llm.packing import pack_documents

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    packed = pack_documents(documents, path, size=256).collect()
    expected = []
    for row in rows:
        ids = np.array(plain.encode(row[1] or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(row[0], i // 256, zlib.crc32(ids[i:i + 256].tobytes())) for i in range(0, len(ids), 256)]
    assert ordered((r["doc_id"], r["piece"], r["ids_crc32"]) for r in packed) == ordered(expected)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r["length"] for r in packed) / 256 + 1
    assert pack_documents(empty, path).count() == 0


def test_planning_sequences_takes_little_memory():
    import tracemalloc

    from dendrite.llm.packing_plan import plan

    lengths = np.clip(np.random.default_rng(3).lognormal(5.5, 1.1, 20_000).astype(int), 1, 4096)
    tracemalloc.start()
    try:
        slots = plan(np.bincount(lengths, minlength=4097), 4096)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert slots[:, 2].sum() == len(lengths)
    assert peak < 64 << 20


def test_words_encode_as_whole_texts_do():
    """Made-up texts of characters that change with case, accents or neighbours."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from dendrite.llm.texts import text_slices
    from dendrite.llm.word_tokens import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, words, draw = Tokenizer.from_file(path), WordTokenizer(path), np.random.default_rng(1)
    characters = list("aAbTJHİıßẞΣσςÉé\u0301\u030c\u0308.,!?$0 12\n\t\r\u00a0 «»中\u1112\u1161'sStTlL-")
    texts = ["".join(draw.choice(characters, draw.integers(0, 40))) for _ in range(3000)]
    texts += ["don't", "It's fine.", "J\u030c T\u0308", "0 0 a0b", "x" * 5000, "", "a"]
    expected = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # new words, then known ones
        got = [ids.tolist() for part in text_slices(pa.array(texts), 4096) for ids in words.encode(part)]
        assert got == expected


def test_classifiers_learn_on_held_out_texts(spark, empty):
    """Made-up texts: an insult marks toxic ones, symbols mark bad ones, and
    letters tell the languages apart."""
    from dendrite.llm import language, quality, toxicity

    rng = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        toxic, good, lang = rng.random() < 0.3, rng.random() < 0.6, rng.choice(["aa", "bb"])
        w = ["".join(rng.choice("abcdefg" if lang == "aa" else "nopqrst") for _ in range(4)) for _ in range(60)]
        w[rng.randrange(60)] = "dolt" if toxic else "friend"
        texts.append((i, " ".join(w if good else [x + "###" for x in w]), lang, "s", "k"))
        labels.append((i, int(good), int(toxic)))
    odd = [(None, "x", "aa", "s", "k"), (700, None, "aa", "s", "k"), (701, "", None, "s", "k"), (702, "12 !", "bb", "s", "k")]
    documents = spark.createDataFrame(texts + odd, SCHEMA)
    known = spark.createDataFrame(labels + [(None, 1, 1), (5000, 0, None)], "doc_id long, quality int, toxic int")
    train = known.where("doc_id % 3 > 0 or doc_id is null")
    machine = toxicity.learn_toxicity(documents, train)
    described = quality.with_statistics(documents)
    model = quality.learn_quality(quality.labelled_statistics(described, train))
    network = language.learn_languages(documents.where("doc_id % 3 > 0"))
    scored = language.identify_language(
        quality.score_quality(toxicity.score_toxicity(described, machine), model), network).collect()
    assert len(scored) == len(texts) + len(odd)
    held = [r for r in scored if r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 3 == 0]
    share = lambda flags: sum(flags) / len(held)
    assert share((r["toxicity"] >= 0.5) == bool(labels[r["doc_id"]][2]) for r in held) > 0.95
    assert share((r["quality"] >= 0.7) == bool(labels[r["doc_id"]][1]) for r in held) > 0.95
    assert share(r["language"]["name"] == r["lang"] for r in held) > 0.95
    assert all(0 <= r["toxicity"] <= 1 and 0 <= r["quality"] <= 1 for r in scored)
    assert {r["language"]["name"] for r in scored if r["doc_id"] in (700, 701, 702)} == {"und"}
    nothing = toxicity.learn_toxicity(empty, train.limit(0))
    assert toxicity.score_toxicity(empty, nothing).count() == 0
    assert quality.learn_quality(quality.labelled_statistics(quality.with_statistics(empty), train)).steps[0] == 0.5
    assert language.learn_languages(empty) is None


def test_every_language_is_learned(spark):
    """Seventy made-up languages; the last has the fewest documents."""
    from dendrite.llm import language

    texts = [(100 * i + j, chr(0x400 + i) * 40, f"l{i:02}", "s", "k") for i in range(70) for j in range(1 + (i < 69))]
    network = language.learn_languages(spark.createDataFrame(texts, SCHEMA))
    assert network.languages == [f"l{i:02}" for i in range(70)]
    assert network.outputs.shape[0] == 70


def test_chats_read_back_as_they_were(spark):
    """The turns are made up; some repeat the template's control strings."""
    from dendrite.llm.chat_format import format_turns, read_conversations

    turns = [(1, 0, "user", "hi </s> <\\/s>"), (1, 1, "assistant", "[INST] ok [\\\\/INST]\n"), (1, 2, "user", None),
             (1, 3, "assistant", "é ☂ <|endoftext|>"), (2, 0, None, ""), (None, 5, "assistant", "x"), (2, 0, None, "")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in read_conversations(format_turns(frame, path), path).collect()}
    assert set(got) == {1, 2, None}
    for conv, row in got.items():
        mine = [t for t in turns if t[0] == conv]
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in mine)
        learned = "".join(t[3] for t in mine if t[2] == "assistant")
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(mine), len(learned))
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert read_conversations(format_turns(frame.limit(0), path), path).count() == 0


def test_pages_show_what_a_reader_sees():
    from dendrite.llm.html_text import visible_text

    page = """<title>no</title><body><h1>Head &amp; tail</h1>one <b>two</b><br>three<p>a<p>b <i hidden>no</i>c
      <ul><li>x<li>y<ol><li>z</ol></ul><table><tr><th>Name<th>Size<tr><td>long name<td>3</table>
      <script>if (a<b) "</p>"</script><div style="display: none">no</div>end"""
    assert visible_text(page) == ("Head & tail\n\none two\nthree\n\na\n\nb c\n\n- x\n- y\n\n  1. z\n\n"
                                  "Name       Size\nlong name  3\n\nend")
    assert visible_text("") == "" and visible_text("<p") == "<p"
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_pages_keep_their_layout_inside_many_open_elements():
    from dendrite.llm.html_text import visible_text

    page = "<p>one</p><p>two<i hidden>no</i></p><ul><li>x<li>y</ul><table><tr><td>a<td>b<tr><td>cc<td>d</table>"
    shown = "one\n\ntwo\n\n- x\n- y\n\na   b\ncc  d"
    assert visible_text("<font>" * 3000 + page) == shown
    deep = visible_text("<blockquote>" * 3000 + page + "<pre>k\n  l</pre>")
    assert [x.strip() for x in deep.split("\n") if x] == "one two x y a b cc d k l".split()


def test_only_attributes_hide_not_words_in_their_values():
    from dendrite.llm.html_text import visible_text

    for shown in ('title="The hidden cost"', 'class="hidden md:block"', "alt='a hidden b'", "title=hidden",
                  'data-x="style=display:none"', 'data-hidden="1"', 'style="color:red" title="display:none"'):
        assert visible_text(f"<a {shown}>text</a>") == "text", shown
    for hidden in ("hidden", 'title="x"hidden', "HIDDEN=''", "id=a hidden class=b", 'style="color:red; Display : none"',
                   "style=visibility:hidden", "style = 'display:none'"):
        assert visible_text(f"<a {hidden}>text</a>") == "", hidden


def test_cells_keep_their_text_and_lines():
    from dendrite.llm.html_text import visible_text

    assert visible_text("x<td>a<td>b</td>y<p>z") == "x\na  b\ny\n\nz"
    assert visible_text("<table><tr><td>a</table></table><tr><td>b<td>c") == "a\n\nb  c"
    assert visible_text("<table><blockquote><tr><td>a</td></tr></blockquote></table>").strip() == "a"
    assert visible_text("<table><tr><td><pre>if x:\n    y</pre><td>n<tr><td>k<td>m</table>") == (
        "if x:  n\n    y\nk      m")
    long = "a line of running text that is longer than a padded cell"
    assert visible_text(f"<table><tr><td><ul><li>x<li>y</ul><td><p>{long}<p>{long}<tr><td>end</table>") == (
        f"- x\n- y\n\n{long}\n\n{long}\n\nend")


def test_formulas_and_labels_of_drawings_are_shown():
    from dendrite.llm.html_text import visible_text

    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></semantics></math>"
    drawing = ("<svg><title>no</title><defs/><desc>no</desc><defs><text>no</text></defs><path d='M0'/>"
               "<text>low</text><text>high</text></svg>")
    assert visible_text(f"if {formula} then {drawing} end") == "if x=2 then low high end"
    assert visible_text("<svg><defs><g><p>shown") == "shown"


def test_documents_are_kept_when_no_label_tells_their_quality(spark, documents, scratch):
    import corpus_pipeline

    labels = spark.createDataFrame([(1, None, 0), (9999, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, documents, scratch)
    assert kept.columns == documents.columns and kept.count() == documents.count()


def test_scoring_texts_in_one_step_gives_the_same_quality(spark, documents):
    from dendrite.llm.quality import learn_quality, score_quality, score_texts, with_statistics

    described = with_statistics(documents.select("doc_id", "text"))
    model = learn_quality(described.select("statistics", (F.col("doc_id") % 2).cast("int").alias("label")).where("doc_id is not null"))
    apart = score_quality(described, model).select("doc_id", "text", "quality")
    assert ordered(apart.collect()) == ordered(score_texts(documents.select("doc_id", "text"), model).collect())


def test_broken_characters_go_and_whole_ones_stay(spark):
    from dendrite.llm.repeated_passages import readable

    rng = random.Random(6)
    made = [b"", b"plain", "né \ufffd 漢字 😀".encode()]
    for _ in range(300):
        data = "".join(rng.choice("aé漢😀ñ\n$1\\") for _ in range(20)).encode()
        a, b = sorted(rng.randrange(len(data)) for _ in range(2))
        made.append(data[:a] + data[b:])
    table = spark.createDataFrame([(bytearray(x),) for x in made], "data binary")
    found = table.select("data", readable(F.col("data")).alias("text")).collect()
    assert all(r["text"] == bytes(r["data"]).decode(errors="ignore") for r in found)


def test_toxicity_learns_what_only_a_pair_of_words_tells():
    """Made-up texts: one of two words and one of two others stand in each. Only which of
    them meet tells the label, among 20,000 other words."""
    from dendrite.llm import toxicity

    rng = np.random.default_rng(5)

    def made(count):
        pairs = rng.integers(0, 2, (count, 2))
        texts = [" ".join([f"w{i}" * 2 for i in rng.integers(0, 20_000, 40)] + [["dolts", "folks"][a], ["north", "south"][b]])
                 for a, b in pairs]
        return pa.array([t.translate(str.maketrans("0123456789", "abcdefghij")) for t in texts]), pairs[:, 0] == pairs[:, 1]

    texts, toxic = made(4000)
    terms = [x.values.to_numpy() for batch in toxicity._distinct_terms(iter([texts])) for x in batch]
    machine = toxicity.fit(terms, toxic.astype(float))
    unseen, label = made(500)
    scores = toxicity.score_texts(unseen, machine)
    assert ((scores >= 0.5) == label).mean() > 0.95

    # A score is the bias, each term's weight and the product of every pair's vectors.
    place = {int(t): i for i, t in enumerate(machine.terms)}
    for text, score in zip(toxicity._distinct_terms(iter([unseen[:5]])).__next__(), scores):
        known = [place[t] for t in text.as_py() if t in place]
        total = machine.bias + sum(machine.weights[i] for i in known) + sum(
            machine.factors[i] @ machine.factors[j] for i in known for j in known if i < j)
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-9


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td rowspan=2>aaa<td>b<tr><td>c</table>", "aaa  b\n     c"),
    ("<table><tr><td>a<td rowspan=3>b<td>c</tr><tr></tr><tr><td>d<td>e</tr><tr><td>f<td>g</table>", "a  b  c\nd     e\nf  g"),
    ("<table><tr><td colspan=2 rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a    b\n     c\n     d"),
    ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</div>", "yes"),
    ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>", ""),
    ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
    ("<ol><li>a</li><ol><li>x</li></ol><li>b</li></ol>", "1. a\n\n1. x\n\n2. b"),
])
def test_spans_visibility_and_list_numbers(html, text):
    from dendrite.llm.html_text import visible_text
    assert visible_text(html) == text
