"""Credentials in texts, told apart by who else holds them.

Candidates are found by pattern.  Each candidate's hash is then counted over the
whole corpus by distinct repositories and owners: a value that many owners or repositories
hold is a copied example, one that a few hold looks live if its characters also look random.  Words, dated titles, UUIDs and checksums don't.  Long
opaque strings without a telling name are reported only where they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.quality import replace_text
from tessera.session import ensure_checkpoint_dir

MAX_OWNERS = 2
#: A value in more repositories than this was copied widely, even if a single large owner holds them all.
MAX_REPOSITORIES = 20
#: Code points of the blocks that texts are cut from.
BLOCK = 4096

#: Kind, pattern, group with the value, least length of the value; in order of report.
ASSIGNED = ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6)
ACCESS_KEY = ("access", r"AKIA[A-Z0-9]{16,}", 0, 20)
HEX_STRING = ("hex", r"[0-9a-f]{24,}", 0, 24)
OPAQUE = ("opaque", r"[A-Za-z0-9_-]{24,}", 0, 24)
NAMED_KINDS = (ASSIGNED, ACCESS_KEY, HEX_STRING)

#: Where letters and digits meet, or a capital follows a run of one or two small letters: rare in words.
_SWITCH = r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|(?<![a-z]{2})[a-z](?=[A-Z])"
#: UUIDs and the checksums that name commits and files: random, but no secret by themselves.
_IDENTIFIER = (r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})"
               r"(?![0-9a-z])")

#: A name and a colon before a value that more words follow: a sentence, not a setting.
_SENTENCE = r"^[A-Za-z]+:\x20+[A-Za-z0-9]"


def _matches(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern, left to right: each with the length of the text since the one before."""
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.transform(gaps, F.length).alias("gap"),
                          F.transform(gaps, lambda gap: gap.rlike(r"^\x20+[A-Za-z]")).alias("starts_with_word"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    follows = lambda i: F.try_element_at(pieces, i + 2)["starts_with_word"]
    found = F.transform(pieces, lambda p, i: F.struct(
        F.lit(order).alias("order"), F.lit(kind).alias("kind"), i.alias("place"), p["gap"].alias("gap"),
        F.length(p["whole"]).alias("length"), p["value"].alias("value"),
        (p["whole"].rlike(_SENTENCE) & follows(i)).alias("in_sentence")))
    none = F.array().cast("array<struct<order:int,kind:string,place:int,gap:int,length:int,value:string,in_sentence:boolean>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["value"].isNotNull())).otherwise(none)


def _looks_random(kind: Column, value: Column, in_sentence: Column) -> Column:
    """Whether a value's characters are those of a credential rather than of words, dates or identifiers.

    A named value needs a letter next to a digit or mixed case inside; an unnamed one, and one in the middle of a
    sentence, needs a switch of character class at every sixth character on average.
    """
    rest = F.regexp_replace(value, _IDENTIFIER, "")
    switches = F.regexp_count(rest, F.lit(_SWITCH))
    mixed = (switches >= 4) & (6 * switches >= F.length(rest))
    named = value.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]") | (F.regexp_count(value, F.lit(_SWITCH)) >= 2)
    return (F.when(kind == ACCESS_KEY[0], F.lit(True))
            .when((kind == ASSIGNED[0]) & ~in_sentence, named).otherwise(mixed))


def _spans(rows: DataFrame) -> DataFrame:
    """Candidate spans of ``rows`` with their places, without opaque strings that overlap a named span."""
    matches = rows.select("row", "owner", "repository", F.inline("matches"))
    so_far = (Window.partitionBy("row", "order").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opaque = F.col("kind") == OPAQUE[0]
    least = F.coalesce(*[F.when(F.col("kind") == k[0], F.lit(k[3])) for k in (*NAMED_KINDS, OPAQUE)])
    spans = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
             .withColumn("start", F.col("end") - F.col("length")).where(F.length("value") >= least)
             .where(~opaque | (F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9].*[0-9].*[0-9]"))))
    # A named span that starts before an opaque one's end overlaps it if it ends after its start.
    by_start = (Window.partitionBy("row").orderBy(F.when(opaque, F.col("end")).otherwise(F.col("start")), F.desc("order"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reach = F.max(F.when(~opaque, F.col("end"))).over(by_start)
    return (spans.withColumn("reach", reach).where(~opaque | F.coalesce(F.col("reach") <= F.col("start"), F.lit(True)))
            .drop("reach", "gap", "place"))


def _judged(docs: DataFrame, text_col: str, owner_col: str, repository_col: str, max_owners: int, max_repositories: int,
            kept: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(row, doc, found)`` for every row of ``docs``, and the judged spans of those rows."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.struct(*[f"`{c}`" for c in kept]).alias("doc"), F.col(owner_col).alias("owner"),
                        F.col(repository_col).alias("repository"),
                        F.concat(*[_matches(text, i, *kind) for i, kind in enumerate((*NAMED_KINDS, OPAQUE))]).alias("matches"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    spans = (_spans(rows.filter(F.size("matches") > 0)).withColumn("hash", F.sha2("value", 256))
             .withColumn("random", _looks_random(F.col("kind"), F.col("value"), F.col("in_sentence"))))
    held = (spans.groupBy("hash", "owner", "repository").agg(F.max("random").alias("random"))
            .groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.max("random").alias("random"))
            .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                                 F.max("random").alias("known_random")))
    # A value that looks random where it is named counts as random everywhere but in sentences.
    live = ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
            & (F.col("random") | (F.col("known_random") & ~F.col("in_sentence"))))
    judged = (spans.join(held, "hash").withColumn("live", live).filter(F.col("live") | (F.col("kind") != OPAQUE[0])))
    return rows.select("row", "doc", (F.size("matches") > 0).alias("found")), judged


def _with_spans(rows: DataFrame, per_row: DataFrame, name: str) -> DataFrame:
    """``doc`` and the column ``name`` of ``per_row``, an empty array where a row has none."""
    none = F.array().cast(per_row.schema[name].dataType)
    return (rows.filter("found").join(per_row, "row", "left").select("doc", F.coalesce(name, none).alias(name))
            .unionByName(rows.filter(~F.col("found")).select("doc", none.alias(name))))


def find_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: array of ``(start, end, kind, live, owners, repositories)``.

    Places are code points from 0, end exclusive, ordered by start, then kind.
    ``live`` tells that at most ``max_owners`` distinct owners and ``max_repositories`` distinct repositories
    hold the value and that it looks random, by itself or where it is named; a missing owner or repository
    counts as one more.  Opaque strings are listed only when live.  Where a corpus doesn't name
    repositories, each document stands for one.  Null and empty texts hold no secrets.
    The work grows with the matches of a text, not with their pairs.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "secrets"]
    rows, judged = _judged(docs, text_col, owner_col, repository_col, max_owners, max_repositories, kept)
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "order", "end", "kind", "live", "owners", "repositories"))).alias("secrets"))
    plain = F.transform("secrets", lambda s: F.struct(
        *[s[c].alias(c) for c in ("start", "end", "kind", "live", "owners", "repositories")]))
    return _with_spans(rows, listed.select("row", plain.alias("secrets")), "secrets").select("doc.*", "secrets")


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, put together from blocks of ``BLOCK`` code points."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    block = lambda i: F.coalesce(F.try_element_at(blocks, i + 1), F.lit(""))
    within = F.substring(block(first), start % BLOCK + 1, end - start)
    across = F.concat(F.substring(block(first), start % BLOCK + 1, F.lit(BLOCK)),
                      F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                      F.substring(block(last), F.lit(1), end % BLOCK))
    return F.when(first == last, within).otherwise(across)


def redact_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source",
                   repository_col: str = "doc_id", mark: str = "[secret]") -> DataFrame:
    """``docs`` with the value of every live-looking credential replaced by ``mark``; names and examples stay.

    A column ``n_chars`` is brought up to date with the text.
    """
    rows, judged = _judged(docs, text_col, owner_col, repository_col, MAX_OWNERS, MAX_REPOSITORIES, docs.columns)
    # The value ends its span.  What lies between the values stays; ``from`` is the end of all earlier ones.
    values = judged.filter("live").select("row", (F.col("end") - F.length("value")).alias("start"), "end").distinct()
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (values.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0))).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "from"))).alias("cuts")))
    text, blocks = F.col(f"doc.`{text_col}`"), F.col("blocks")
    kept = F.transform("cuts", lambda c: F.when(c["start"] >= c["from"], F.concat(
        _part(blocks, c["from"], c["start"]), F.lit(mark))).otherwise(""))
    rest = _part(blocks, F.array_max(F.transform("cuts", lambda c: c["end"])), F.length(text))
    found = _with_spans(rows, cuts, "cuts").withColumn("blocks", F.when(F.size("cuts") > 0, F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))))
    clean = F.when(F.size("cuts") > 0, F.concat(F.array_join(kept, ""), rest)).otherwise(text)
    return replace_text(found.withColumn("redacted", clean), docs.columns, text_col, "redacted")
