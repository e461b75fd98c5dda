import re
from collections import Counter

from corpora import odd_documents, prose
from pyspark.sql import functions as F

from tessera.llm.quality import clean_documents, failed_rule, judge_quality, remaining_lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(text):
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": dup, "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words)}


def test_measures_equal_brute_force(spark):
    docs = odd_documents(spark)
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = brute_force(row["text"])
        assert {k: row[k] for k in want} == want
        assert not (row["base_failed"] and row["kept"])


def test_line_rules():
    assert failed_rule("The river was quiet and the stone was amber.") is None
    assert failed_rule("A long line that goes on without any mark at its end") is None
    assert failed_rule("  ") is None
    assert failed_rule("¿Qué?") is None
    assert failed_rule("Home | About | Contact | Login | Help") in ("navigation", "punctuation")
    assert failed_rule("home search login menu help") == "navigation"
    assert failed_rule("Read more") == "boilerplate"
    assert failed_rule("### $$$ word *** &&&") == "punctuation"
    assert failed_rule("© 2020 Example. All rights reserved.") == "boilerplate"


def test_ordinary_sentences_stay():
    for line in ("«Nein», sagte er und ging.", "« Oui » dit-il, et « non » dit-elle.", "El col·legi és obert.",
                 "• two cups of sifted flour", "Bake the cookies for ten minutes.", "The film was released under the title Dawn.",
                 "The mill was powered by water until 1920.", "Critics said the privacy policy was too long."):
        assert failed_rule(line) is None, line
    for line in ("Start » News » Local sport", "Tips · Video · Local news · Weather map"):
        assert failed_rule(line) == "navigation", line
    for line in ("We use cookies to improve this site.", "Read our cookie policy here, please.", "Licensed under CC BY-NC 4.0.",
                 "Released under the MIT License.", "By signing up you agree to our terms of service."):
        assert failed_rule(line) == "boilerplate", line


def test_short_lines_without_a_mark_stay():
    text = """Methods and results
- two cups flour
- one spoon sugar
Under the hill
the river sleeps
สวัสดีชาวโลก
今日は良い天気
東京 大阪
total = 0
a[i] = b
if x == y && z:
### Usage
Read the privacy policy before you write one, said the professor."""
    assert remaining_lines(text.split("\n")) == text.split("\n")
    code = [f"x{i} = y{i}" for i in range(60)]
    assert remaining_lines(code) == code


def test_menus_with_an_entry_per_line_go():
    menu, heading = ["About us", "Local news", "Sport", "Weather", "Jobs"], ["Results", "", "We found three stones."]
    assert remaining_lines(menu + heading + menu) == heading[1:]
    assert remaining_lines(heading) == heading


def varied(n, start=0):
    return " ".join(f"word{i}" for i in range(start, start + n)) + "."


def test_cleaning_removes_lines_then_documents(spark):
    good, menu = varied(80), " | ".join(f"topic{i}" for i in range(60))
    rows = [(1, f"{good}\nRead more\n{varied(9, 500)}", 0, "x"), (2, f"{menu}\n{menu}x\nA short finished line.", 0, "x"),
            (3, None, 0, "x"), (4, good, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, kept string")
    kept = {r["doc_id"]: r for r in clean_documents(docs).collect()}
    text = f"{good}\n{varied(9, 500)}"
    assert set(kept) == {1, 4} and kept[1]["text"] == text and kept[1]["n_chars"] == len(text)
    assert kept[1]["kept"] == "x" and clean_documents(docs).dtypes == docs.dtypes
    assert clean_documents(docs.limit(0)).count() == 0


def test_plain_prose_is_kept(spark):
    docs = spark.range(20).withColumn("text", F.lit(prose(300, 9)))
    assert judge_quality(docs).filter("kept").count() == 20
