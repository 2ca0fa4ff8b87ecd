"""The text operators against brute-force versions on small tables with odd rows.

All texts, names and control strings here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkreg.llm import (
    chat,
    decontamination,
    exact_dedup,
    language,
    main_text,
    pieces,
    quality,
    queries,
    simhash,
    token_files,
    url_rules,
)

DOCS = "doc_id long, text string, lang string, key string, row string"
SYLLABLES = "ba ko mi tu re la so ne di pu ga ve".split()


def sentence(random_: random.Random, words: int) -> str:
    return " ".join("".join(random_.choices(SYLLABLES, k=random_.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, repeated rows, nulls, blanks and a very long text."""
    r = random.Random(1)
    base = [sentence(r, 60) for _ in range(12)]
    near = [t.replace(" ", "  ", 3) + " " + sentence(r, 1) for t in base[:4]]
    odd = ["", " \n", None, "Ünï 漢字 <|endoftext|> \x00 a  b ", "x", "a b", sentence(r, 30_000), base[0].upper(), base[1]]
    rows = list(enumerate(base + near + odd + base[2:5]))
    return [*rows, rows[0], (None, base[0]), (None, None), (-5, base[3])]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, None, "k", "r") for i, t in rows], DOCS).repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("settings", [{}, {"capacity": 2, "key_bits": 3}])
def test_exact_duplicates_equal_grouping_by_text(spark, texts, settings):
    groups: dict[str, list] = {}
    for i, t in texts:
        groups.setdefault(lower(t), []).append(i)
    expected = []
    for i, t in texts:
        ids = groups[lower(t)]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), keep is None or i == keep, hashlib.sha256(lower(t).encode()).hexdigest()))
    found = exact_dedup.exact_duplicates(docs_of(spark, texts), **settings).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_dropping_copies_keeps_one_row_of_each_text(spark, texts):
    docs = docs_of(spark, texts)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r["text"]) for r in kept.collect()) == sorted({lower(t) for _, t in texts})


def test_near_duplicates_equal_comparing_all_pairs(spark, texts):
    def print_of(text):
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [print_of(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = [(i, f"{p:016x}", smallest[g]) for (i, _), p, g in zip(texts, prints, group, strict=True)]
    found = simhash.near_duplicates(docs_of(spark, texts)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_dropping_near_copies_keeps_one_row_of_each_group(spark):
    r = random.Random(9)
    copied, clean, other = (sentence(r, 60) for _ in range(3))
    rows = [(1, copied), (2, copied.replace(" ", "  ")), (2, clean), (3, other), (3, other), (3, other.upper()), (None, copied)]
    docs = docs_of(spark, rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(row["doc_id"], lower(row["text"])) for row in kept.collect()]
    assert sorted(found, key=repr) == sorted([(1, lower(copied)), (2, lower(clean)), (3, lower(other)), (None, lower(copied))], key=repr)


def test_crowded_cells_lose_no_link():
    """Many fingerprints in one cell link up as they do when all pairs are compared."""
    r = np.random.default_rng(0)
    prints = np.unique(np.bitwise_xor.reduce(1 << r.integers(0, 64, (300, 3)).astype(np.uint64), axis=1))
    a, b = simhash._links(np.zeros(len(prints), int), prints, np.arange(len(prints)), 4)
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 4).all()

    def groups(pairs):
        root = list(range(len(prints)))
        for x, y in pairs:
            root = [root[x] if g == root[y] else g for g in root]
        return len(set(root))

    every = [(x, y) for x in range(len(prints)) for y in range(x) if (prints[x] ^ prints[y]).bit_count() <= 4]
    assert groups(zip(a.tolist(), b.tolist(), strict=True)) == groups(every)


def test_conversations_can_be_read_back(spark):
    tricky = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_sep|>", "", None, "a\nb", "<|"]
    turns = [(1, n, "assistant" if n % 3 else "user", t) for n, t in enumerate(tricky)] + [(2, None, None, "x"), (2, 1, "assistant", "y"), (2, 1, "assistant", "y"), (None, 0, "us\ner", "z")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, formatted int")
    found = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [(role, text or "") for _, _, role, text in turns[:6]]
    assert found[1]["learned"] == "".join(text or "" for _, _, role, text in turns[:6] if role == "assistant")
    assert [(t["role"], t["text"]) for t in found[2]["turns"]] == [("", "x"), ("assistant", "y"), ("assistant", "y")]
    assert [(t["role"], t["text"]) for t in found[None]["turns"]] == [("us\ner", "z")]
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("a.net", "/x/", "allow"), ("b.a.net", "", "block"), ("org", "/q", "allow"), (None, "/", "block")]
    urls = ["http://A.net/x/1", "http://a.net/y", "https://z.b.a.net", "http://net", "http://ba.net/?q", "s://org/q?x", "org/q", None, "", "http://x.org#/q"]
    expected = ["a.net/x/", "net/", "b.a.net", None, "net/", "org/q", None, None, None, None]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == expected
    assert [r["verdict"] for r in found] == ["allow", "block", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (found[0]["host"], found[0]["path"], found[7]["host"]) == ("a.net", "/x/1", "")


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    body = "<p>First &amp; longest   paragraph of the article, with <b>bold</b> words.<br>More.</p><p>Short.</p>"
    html = f"<html><head><title>T</title></head><body><nav><ul><li>Menu</li></ul></nav><article><h1>Head</h1>{body}</article><div class='comments'><p>Reader says a lot here, nearly as long as the text.</p></div><footer>Foot</footer></body></html>"
    pages = spark.createDataFrame([(1, "u", html, 0), (2, None, None, 0), (3, "", "", 0), (4, "", "<p>" * 3000 + "deep", 0)], "page_id long, url string, html string, text int")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Head First & longest paragraph of the article, with bold words. More. Short.", 2: "", 3: "", 4: "deep"}


def test_main_text_of_uneven_parts_is_whole():
    r = random.Random(6)
    short, long = sentence(r, 40), sentence(r, 300)
    links = "<div><ul>" + "<li><a href='/x'>Elsewhere</a></li>" * 20 + "</ul></div>"
    for page in (
        "<article><h1>Title</h1><div>{}</div><div>{}</div></article>",
        "<main><section><h1>Title</h1><p>{}</p></section><section><div>{}</div></section></main>",
        "<div><h1>Title</h1><table><tr><td>{}</td><td>{}</td></tr></table></div>",
    ):
        assert main_text.main_text(f"<body>{links}{page.format(short, long)}{links}</body>") == f"Title {short} {long}"


def test_articles_and_a_heading_beside_them_are_kept():
    r = random.Random(10)
    first, second = sentence(r, 150), sentence(r, 40)
    links = "<nav><ul>" + "<li><a href='/x'>Elsewhere</a></li>" * 20 + "</ul></nav>"
    page = f"<body>{links}<main><h1>Title</h1><article><p>{first}</p></article><article><p>{second}</p></article></main><footer>Foot</footer></body>"
    assert main_text.main_text(page) == f"Title {first} {second}"


def test_long_malformed_pages_take_seconds():
    """Made up for the test: a megabyte of elements that are never closed, and of tags that never end."""
    began = time.process_time()
    assert main_text.main_text("<p>text<object>" + "<div>" * 200_000) == "text"
    assert main_text.main_text("<p>text</p>" + "<a " * 350_000) == "text"
    assert time.process_time() - began < 60


def test_side_words_do_not_silence_the_main_text():
    r = random.Random(7)
    first, second, aside = sentence(r, 40), sentence(r, 200), sentence(r, 30)
    text = f"<h1>Title</h1><p>{first}</p><p>{second}</p>"
    for page in (
        f"<div class='layout has-sidebar'>{text}<div class='sidebar'>{aside}</div></div>",
        f"<form>{text}<div class='footer'>{aside}</div></form>",
        f"<article><section id='social-policy'><h2 id='form-and-function'>Title</h2><p>{first}</p></section><p>{second}</p></article>",
        f"<article>{text}</article><div class='comments'>{aside * 20}</div>",
        f"<div>{text}</div><div class='comments'>{aside * 20}</div>",
    ):
        assert main_text.main_text(f"<body>{page}</body>") == f"Title {first} {second}"


def test_silence_ends_where_an_end_tag_is_left_out():
    r = random.Random(8)
    first, second = sentence(r, 40), sentence(r, 100)
    for page in (
        "<article><p class='notice'>Note<p>{}<p>{}</article>",
        "<article><p class='notice'>Note<div>{}</div><p>{}</article>",
        "<article><ul><li class='ad'>Note<li>{}<li>{}</ul></article>",
        "<article><dl><dt class='ad'>Note<dd>{}<dd>{}</dl></article>",
        "<article><table><tr class='ad'><td>Note<tr><td class='ad'>Note<td>{}<td>{}</table></article>",
        "<head><title>Note</title><body><p>{}<p>{}",
    ):
        assert main_text.main_text(page.format(first, second)) == f"{first} {second}"
    nested = "<ul><li>{}<ul><li class='ad'>Note</ul><li>{}</ul>"
    assert main_text.main_text(nested.format(first, second)) == f"{first} {second}"
    assert main_text.main_text(f"<p>{first}<video><p>Note</p></video></p><p>{second}</p>") == f"{first} {second}"


def test_languages_of_unseen_texts(spark):
    r = random.Random(2)
    letters = {"aa": "abcde", "bb": "vwxyé"}
    rows = [(n, " ".join("".join(r.choices(letters[k], k=5)) for _ in range(20)), k) for n, k in enumerate([*letters] * 30)]
    docs = spark.createDataFrame([*rows, (None, None, "aa"), (200, "123 !", None)], "doc_id long, text string, lang string")
    profiles = language.train_language_profiles(docs.where("doc_id < 30"))
    found = language.identify_languages(docs.drop("lang"), profiles).join(docs, "doc_id").where("lang is not null and doc_id >= 30")
    assert found.where("lang = lang_pred").count() == found.count() == 30
    odd = language.identify_languages(docs.where("doc_id is null or doc_id = 200"), profiles).collect()
    assert [(o["lang_pred"], o["score"]) for o in odd] == [("und", 0.0)] * 2
    assert language.identify_languages(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_token_files_hold_what_the_tokenizer_returns(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    unique = list({i: (i, t) for i, t in texts}.values())
    manifest = token_files.write_token_files(docs_of(spark, unique), path, f"file://{tmp_path}/files")
    found = token_files.document_checksums(token_files.read_token_files(manifest)).collect()
    start, expected = 0, []
    for i, text in sorted(unique, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_elias_fano_select_and_decode():
    r = np.random.default_rng(3)
    for values in ([], [0], [5, 5, 5], np.sort(r.integers(0, 10**12, 2000)), np.sort(r.integers(0, 50, 2000))):
        coded = token_files.EliasFano.encode(np.array(values, np.uint64))
        assert coded.decode().tolist() == [coded.select(i) for i in range(len(values))] == list(values)


def test_pieces_are_the_best_path_and_decode_to_the_text(spark, texts):
    vocabulary = [(b"", 0.0)] * 256 + [(p.encode(), -s) for p, s in {" ": 3, "a": 2, "b": 2, "ab": 2.5, " a": 2.2, "aba": 6, "ba": 2.1}.items()]
    model = pieces.PieceModel.build(vocabulary, range(256))

    def best(word: str) -> float:
        scores = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            scores[end] = max((scores[end - len(p)] + s for p, s in ((p.decode(), s) for p, s in vocabulary if p) if word[:end].endswith(p)), default=-np.inf)
        return scores[-1]

    for word in (" abab", "ababab", " baab", "a", " "):
        assert sum(vocabulary[i][1] for i in model.encode([word])[0].tolist()) == pytest.approx(best(word))
    real = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    for used in (model, real):
        encoded = pieces.encode_documents(docs_of(spark, texts), used)
        assert encoded.where("not restored").count() == 0
        back = pieces.decode_documents(encoded, used).collect()
        assert sorted((r["doc_id"] or -99, r["text"]) for r in back) == sorted((i or -99, t or "") for i, t in texts)


def test_leaks_equal_comparing_all_items_with_all_texts(spark):
    r = random.Random(4)
    items = [(n, f"{sentence(r, 20)} {sentence(r, 6)}") for n in range(40)] + [(90, "two words"), (91, None), (92, "")]
    docs = [(n, f"{sentence(r, 150)} {items[n][1].upper() if n % 2 else ''} {sentence(r, 150)}") for n in range(40)]
    docs += [(50, items[7][1].split(". ")[0]), (51, None), (52, ""), (None, items[3][1]), (53, " ".join(t for _, t in items[:5]))]
    expected = {(i, n) for i, text in docs for n, item in items[:40] if item.lower() in (text or "").lower()}
    item_table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for chars in (decontamination.CHARS_PER_INDEX, 2_000):
        indexes = list(decontamination.item_indexes(item_table, chars))
        assert (len(indexes) > 1) == (chars == 2_000)
        found = [(docs[at][0], leak["item"]) for index in indexes for at, leaks in enumerate(decontamination.LeakFinder(index)([t for _, t in docs])) for leak in leaks]
        assert len(found) == len(set(found)) and set(found) == expected
    table = docs_of(spark, docs)
    assert {tuple(row)[:2] for row in decontamination.find_leaks(table, item_table).collect()} == expected
    clean = decontamination.drop_leaks(table, item_table)
    assert clean.columns == table.columns and {row["doc_id"] for row in clean.collect()} == {i for i, _ in docs} - {i for i, _ in expected}
    assert decontamination.find_leaks(table, item_table.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "水在什么温度下沸腾？一百度"), (2, "Mount Everest"), (3, "Photosynthesis!"), (4, "น้ำเดือดที่อุณหภูมิเท่าไร"), (5, "...")]
    docs = [
        (1, "大家好。水在什么温度下沸腾？一百度。谢谢"), (2, "They climbed mount everest, at last"), (3, "photosynthesis"), (4, "ถามว่าน้ำเดือดที่อุณหภูมิเท่าไรครับ"),
        (5, "Mount the Everest 水在 ..."), (6, "on the mount"), (7, "everest"),
    ]
    table, item_table = docs_of(spark, docs), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(row)[:2] for row in decontamination.find_leaks(table, item_table).collect()) == [(n, n) for n in range(1, 5)]
    assert {row["doc_id"] for row in decontamination.drop_leaks(table, item_table.where("item_id in (2, 3)")).collect()} == {1, 4, 5, 6, 7}


def test_block_max_wand_finds_all_items_above_the_threshold():
    r = random.Random(5)
    rows = [(n, " ".join(r.choices("abc", k=12))) for n in range(200)]
    terms = [{" ".join(t) for t in zip(w, w[1:], w[2:], strict=False)} for w in (text.split() for _, text in rows)]
    frequency = {t: sum(t in own for own in terms) for t in set().union(*terms)}
    index = decontamination.ItemIndex.build(rows, frequency, len(rows), 12.0)
    for size in (1, 3, 8, 15):
        asked = r.sample(range(len(index.terms)), size)
        scores: dict[int, float] = {}
        for term in asked:
            for at in range(index.starts[term], index.starts[term + 1]):
                scores[index.items[at]] = scores.get(index.items[at], 0.0) + index.weights[at]
        for least in (0.1, 0.3, 0.6):
            assert index.search(asked, least) == pytest.approx({i: s for i, s in scores.items() if s >= least - 1e-9})


def test_quality_model_agrees_with_labels_it_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality.judge_quality(docs, quality.train_quality_model(docs)).join(labels, "doc_id")
    right = judged.where(F.col("kept") == (F.col("quality") == 1)).count()
    assert right >= 0.97 * judged.count()


def test_quality_of_odd_texts(spark, texts):
    docs = docs_of(spark, texts)
    model = quality.train_quality_model(docs)
    judged = {r["doc_id"]: r for r in quality.judge_quality(docs, model).collect()}
    assert len(judged) == len({i for i, _ in texts}) and not any(judged[i]["kept"] for i, t in texts if i is not None and not (t or "").strip())
    assert quality.judge_quality(docs.limit(0), quality.train_quality_model(docs.limit(0))).count() == 0


def test_empty_tables_give_no_rows(spark, tmp_path):
    empty = docs_of(spark, [(1, "x")]).where("doc_id > 1")
    model = pieces.PieceModel.build([(b"", 0.0)] * 256 + [(b"a", -1.0)], range(256))
    manifest = token_files.write_token_files(empty, queries.tokenizer_path(queries.BYTE_TOKENIZER), f"file://{tmp_path}/files")
    for found in (
        exact_dedup.exact_duplicates(empty), exact_dedup.drop_exact_duplicates(empty), simhash.near_duplicates(empty),
        simhash.drop_near_duplicates(empty), pieces.encode_documents(empty, model), token_files.read_token_files(manifest),
    ):
        assert found.count() == 0
    assert language.train_language_profiles(empty) == {}
