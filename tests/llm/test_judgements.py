import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from shopfloor.llm import language_id, license_scan, mixing, quality, secret_scan


def test_mix_meets_its_targets(make_docs):
    draw = random.Random(3)
    docs = make_docs([(i, "w " * draw.randrange(1, 60), None, draw.choice("aaaaabcd")) for i in range(900)])
    rows = mixing.mix_sources(docs).collect()
    sizes, targets, taken = {}, {}, {}
    for x in rows:
        sizes[x.source] = sizes.get(x.source, 0) + x.size
        taken[x.source] = taken.get(x.source, 0) + x.taken
        targets[x.source] = x.target
        assert 0 <= x.taken <= 2 * x.size
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-9
        assert abs(taken[source] - target) <= 60
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.mixed_documents(docs).count() == sum(x.copies for x in rows)


def test_mix_of_odd_rows(odd_docs, no_docs):
    found = mixing.mix_sources(odd_docs)
    assert found.count() == odd_docs.count()
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == found.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(no_docs).count() == 0


def test_languages_are_told_apart(make_docs, no_docs, odd_docs):
    # made-up languages: words from two sets of syllables
    draw, sounds = random.Random(5), {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}
    text = lambda s: " ".join("".join(draw.choices(s, k=3)) for _ in range(30))
    docs = make_docs([(i, text(sounds[k]), k) for i in range(300) for k in ["xx", "yy"][i % 2:][:1]])
    trained = language_id.train(docs, ~language_id.held_out())
    found = language_id.identify(docs, trained).join(docs.select("doc_id", "lang"), "doc_id").where(language_id.held_out())
    assert found.where("lang_pred <> lang or not accepted").count() == 0 < found.count()
    other = language_id.identify(make_docs([(1, None), (2, "12 !!"), (3, "这是另一种语言的文字" * 20)]), trained).collect()
    assert [(x.lang_pred, x.score) for x in other[:2]] == [("und", 0.0)] * 2 and not any(x.accepted for x in other)
    assert language_id.identify(odd_docs, trained).count() == odd_docs.count()
    assert language_id.train(no_docs, F.lit(True)) is None
    assert {x.lang_pred for x in language_id.identify(docs, None).collect()} == {"und"}


def test_languages_of_long_documents_are_learned(make_docs):
    docs = make_docs([*[(i, "kato miru toka", "xx") for i in range(9)],
                      *[(10 + i, "schein berung " * 4_000, "yy") for i in range(9)]])
    model, _ = language_id.train(docs, F.lit(True))
    assert model.languages == ["xx", "yy"]
    parts = language_id.sample_labelled(docs, F.lit(True))
    assert max(len(x.text) for part in parts for x in part.collect()) == language_id.SAMPLE_CHARS


def test_documents_stay_where_no_language_is_known(make_docs):
    docs = make_docs([(i, f"kato miru {i}") for i in range(9)])
    assert sorted(language_id.keep_identified(docs).collect()) == sorted(docs.collect())


def test_repeated_ids_are_sampled_once(make_docs):
    docs = make_docs([*[(1, f"kato {i}", "xx") for i in range(50)], (2, "miru", "xx"), (1, "schein", "yy")])
    learn, check = language_id.sample_labelled(docs, F.lit(True))
    assert sorted((x.lang, x.text) for x in learn.union(check).collect()) == [("xx", "kato 0"), ("xx", "miru"), ("yy", "schein")]


def test_secrets_and_random_strings(make_docs, odd_docs, no_docs):
    # made-up credentials
    draw = random.Random(7)
    rare = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(60)]
    key = "AKIA" + "B7" * 8
    docs = make_docs([(1, f"é Token = 'abcdef12' {key} {'0f' * 12} token=abc"), (2, "an internationalisationalising word")]
                     + [(10 + i, f"see {x} there") for i, x in enumerate(rare)])
    rows = {x.doc_id: x for x in secret_scan.scan_secrets(docs).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 1, 1)
    assert rows[1].spans == "assign:2:19,access:21:41,hex:42:66"
    assert rows[2].spans == ""
    assert sum(rows[10 + i].spans == "random:4:44" for i in range(60)) >= 50
    assert secret_scan.scan_secrets(odd_docs).count() == odd_docs.count()
    assert secret_scan.scan_secrets(no_docs).count() == 0


def test_random_values_of_settings(make_docs):
    # made-up credentials
    draw, upper = random.Random(13), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    settings = [("AWS_SECRET_ACCESS_KEY=", upper + upper.lower() + "0123456789+/", 40, ""),
                ("TOTP_SEED=", upper + "234567", 32, ""), ("SIGNING_KEY=", "0123456789ABCDEF", 40, ""),
                ("SALT=", upper + upper.lower() + "0123456789", 43, "="), ("IV=", upper + upper.lower(), 18, "==")]
    rows = [(100 * i + j, f"export {name}{''.join(draw.choices(symbols, k=size))}{padding}\n")
            for i, (name, symbols, size, padding) in enumerate(settings) for j in range(60)]
    spans = {x.doc_id: x.spans for x in secret_scan.scan_secrets(make_docs(rows)).collect()}
    for i, (name, _, size, padding) in enumerate(settings):
        start = len("export " + name)
        assert sum(spans[100 * i + j] == f"random:{start}:{start + size + len(padding)}" for j in range(60)) >= 50, name


def test_few_random_strings_of_a_length_are_reported(spark):
    few = [(0, 30), (1, 80), *[(2, x) for x in (12, 31, 44)], *[(3, x) for x in (5, 22, 38, 61, 90)]]
    words = [(4, x) for x in range(1, 11) for _ in range(400 // x)]  # most only just pass
    limits = secret_scan.discovery_limits(spark.createDataFrame(few + words, "kind int, bin int"))
    assert all(limits.get(kind, secret_scan.BINS) <= x for kind, x in few)
    assert limits.get(4, secret_scan.BINS) >= 10


def test_quality_counts_and_verdict(make_docs, odd_docs, no_docs):
    draw = random.Random(9)
    good = [" ".join(draw.choices([f"w{i}" for i in range(400)], k=80)) for _ in range(150)]
    bad = [" ".join(draw.choices([f"W{i}!!" for i in range(400)], k=80)) for _ in range(150)]
    twice = "a b c d e f\nx\na b c d e f\n \n#1 & y z"
    docs = make_docs([*enumerate([*good, *bad]), (1000, twice)])
    rows = {x.doc_id: x for x in quality.judge_quality(docs, docs.where("doc_id < 150").select("doc_id")).collect()}
    assert all(rows[i].kept == (i < 150) for i in range(300))
    x = rows[1000]
    assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (17, 18, 2, 1, 12)
    assert x.base_failed and not x.kept
    nobody = docs.limit(0).select("doc_id")
    assert quality.judge_quality(odd_docs, nobody).count() == odd_docs.count()
    assert quality.judge_quality(no_docs, nobody).count() == 0


def test_template_join_finds_what_comparing_in_full_finds():
    draw = random.Random(11)
    template = " ".join(f"t{i}" for i in range(20))
    join = license_scan.TemplateJoin({"x": template}, 0.8, {f"t{i}".encode(): draw.randrange(9) for i in range(20)})
    for _ in range(300):
        words = [f"t{draw.randrange(24)}".encode() for _ in range(draw.randrange(120))]
        wanted = [s for s in range(0, max(1, len(words) - 20), 20)
                  if len(set(words[s:s + 40]) & set(template.encode().split())) >= 16]
        assert len(join.find(words)) == len(wanted)


def test_licences(make_docs, odd_docs, no_docs):
    notice = re.sub(r"\s+", " ", license_scan.TEMPLATES["mit"])
    docs = make_docs([(1, "x CC-BY, the MIT License. cc by"), (2, f"intro {notice} outro"), (3, "commit licenses")])
    rows = {x.doc_id: x for x in license_scan.scan_licenses(docs).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (3, 1, 6, "cc-by,mit")
    assert (rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, None, "mit", 1.0)
    assert (rows[3].labels, rows[3].score) == ("", 0.0)
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_ordinary_strings_are_no_secrets(make_docs):
    # made-up credential
    words = ["docs/Guide2024/Chapter07/Figure3", "org/apache/commons/lang3/StringUtils", "getInternationalisedMessageKey",
             "MAXIMUM_CONNECTION_POOL_SIZE", "src/main/resources/application", "test_rows_that_repeat_are_answered_alike"]
    docs = [(i, f"see {x} there") for i, x in enumerate(words)]
    assert {x.spans for x in secret_scan.scan_secrets(make_docs(docs)).collect()} == {""}
    lone = make_docs([*docs, (99, "see rdM0q7OYmJ2cWTLLfPBxZ5kQ8vAh1NnzUe3GyKsw there")])
    assert {x.doc_id: x.spans for x in secret_scan.scan_secrets(lone).collect() if x.spans} == {99: "random:4:44"}


def test_spans_equal_those_of_python(make_docs):
    draw = random.Random(17)
    pieces = ["Token = '", "api_key:", "abcdef12", "AKIA" + "B7" * 8, "0f" * 12, " ", "é", "\n", '"', "x.y", "=", "\U0001F642"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(300)]
    found = {x.doc_id: x for x in secret_scan.scan_secrets(make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(secret_scan.KINDS.values())
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        listed = ",".join(f"{list(secret_scan.KINDS)[k]}:{start}:{end}" for start, k, end in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_time_grows_with_the_text_not_with_its_hits_squared(make_docs):
    # made-up credentials
    many = make_docs([(1, "token=abcdef12 " * 100_000)])
    begin = time.monotonic()
    assert secret_scan.scan_secrets(many).first().n_assign == 100_000
    assert time.monotonic() - begin < 60


def test_runs_that_touch_other_spans_are_left_out(spark):
    draw = random.Random(19)

    def spans(n):
        cuts = sorted(draw.sample(range(2_000), 2 * n))
        return list(zip(cuts[::2], cuts[1::2]))

    rows = [(i, spans(draw.randrange(300)), spans(draw.randrange(30)) + spans(draw.randrange(9))) for i in range(50)]
    span = "array<struct<start:bigint,end:bigint>>"
    found = spark.createDataFrame(rows, f"i int, a {span}, b {span}").select("i", secret_scan.outside(F.col("a"), F.col("b")).alias("x"))
    for x in found.collect():
        _, a, b = rows[x.i]
        assert [tuple(y) for y in x.x] == [y for y in a if not any(z[0] < y[1] and y[0] < z[1] for z in b)]


def test_marks_stay_with_their_letters():
    words = {"हिन्दी": " हिन्दी ", "ภาษาไทย!": " ภาษาไทย ", "e\u0301te\u0301": " e\u0301te\u0301 ", "a\u2764\ufe0fb": " a b ",
             "\u0301a1b": " a b ", "Ünï_x": " ünï x ", "\u2764\ufe0f": "", "12": ""}
    assert {x: language_id.letters(x.encode()) for x in words} == words


def test_trusted_documents_are_bounded(make_docs, monkeypatch):
    monkeypatch.setattr(quality, "TRUSTED_DOCUMENTS", 3)
    docs = make_docs([(i, f"w{i} " * 100) for i in range(9)])
    ratios = quality.likelihood_ratios(docs, docs.select("doc_id").union(docs.select("doc_id")))
    assert sum(x > 0 for x in ratios) == 2 * 3  # a word and a pair of each


def test_blocks_are_given_up_when_too_few_words_are_left():
    template = {rank: i for i, rank in enumerate(range(0, 20, 2))}  # ten words, others between them

    class Watched(list):
        """Notes how far it is read."""
        def __iter__(self):
            for self.read, x in enumerate(list.__iter__(self), 1):
                yield x

    block = Watched([0, 1, 3, 5, 7, 9, 11, 13, 14, 16, 18])
    assert license_scan.common_words(block, template, 8) == 0 and block.read == 9 < len(block)
    short = Watched([1, 3, 5, 6, 8, 10])
    assert license_scan.common_words(short, template, 4) == 0 and short.read == 4
    assert license_scan.common_words([0, 1, 2, 4, 6], template, 4) == 4


def test_several_templates_are_found_as_by_comparing_in_full():
    draw = random.Random(23)
    templates = {k: " ".join(f"t{draw.randrange(40)}" for _ in range(n)) for k, n in (("x", 12), ("y", 25), ("z", 30))}
    join = license_scan.TemplateJoin(templates, 0.6, {f"t{i}".encode(): draw.randrange(5) for i in range(40)})
    total = 0
    for _ in range(300):
        words = [f"t{draw.randrange(60)}".encode() for _ in range(draw.randrange(200))]
        wanted = []
        for label, text in templates.items():
            own, n = set(text.encode().split()), len(text.split())
            for start in range(0, max(1, len(words) - n), n):
                at = [i for i in range(start, min(start + 2 * n, len(words))) if words[i] in own]
                if len({words[i] for i in at}) >= 0.6 * len(own) - 1e-9:
                    wanted.append((label, at[0], at[-1], len({words[i] for i in at}) / len(own)))
        assert join.find(words) == wanted
        total += len(wanted)
    assert total > 50


def test_phrases_are_found_where_python_finds_them():
    draw = random.Random(29)
    for _ in range(300):
        words = draw.choices([b"cc", b"by", b"mit", b"license", b"apache", b"x"], k=draw.randrange(80))
        wanted = [(label, i) for i in range(len(words)) for phrase, label in license_scan.PHRASES.items()
                  if words[i:i + len(phrase.split())] == phrase.encode().split()]
        assert license_scan.phrase_places(words, license_scan.PHRASES) == wanted
    many = license_scan.phrase_places([b"cc", b"by"] * 300_000, license_scan.PHRASES)
    assert many[-1] == ("cc-by", 599_998)


def test_quality_counts_equal_those_of_python(make_docs):
    draw = random.Random(31)
    pieces = ["a", "b", "é#", "<c>", "a b c d e f", " ", " ", "\n", "\n", "\t", " ", "\U0001F642", "$"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(80))) for _ in range(400)]
    docs = make_docs(list(enumerate(texts)))
    for x in quality.judge_quality(docs, docs.limit(0).select("doc_id")).collect():
        words = re.findall(quality.WORD, texts[x.doc_id])
        lines = [line for line in texts[x.doc_id].split("\n") if re.search(quality.WORD, line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[x.doc_id])),
                  len(lines) - len(set(lines)), len(repeated))
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == wanted
        assert x.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
