"""Find personal data: by its format, and by the words that usually introduce it.

E-mail addresses, IP addresses, card and phone numbers have formats.  Other
identifiers (customer numbers, local phone numbers) only stand out by context.
The search for them is bootstrapped:

1. Spans found by format are the seeds.  The two words before each seed form a
   lexical pattern ("call me at", "card number is").
2. Patterns and instances (seeds and other tokens with digits) are a graph.
   Scores flow both ways a few times: a pattern is as good as the share of its
   instances that are personal data, an instance as good as its patterns.
3. Tokens behind patterns with high scores and enough different seeds are
   reported too, as kind ``context``.

Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import join_small, saved

KINDS = ("email", "ip", "card", "phone", "context")
ROUNDS = 3
# A pattern needs this many different seeds, and this score, to vouch for other tokens.
MIN_SEEDS = 5
MIN_SCORE = 0.8
# The two words before a span, and the number of characters that mostly hold them and are searched first.
_TWO_WORDS = r"\S++\s++\S++\s*+$"
_NEAR = 80

# Runs are matched whole and never given back, and a match can't start inside a
# run that failed, so the time is linear in the text's length.  \G is the end of
# the match before: an address may follow another without a gap.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Characters without which a text can't hold the kind.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Tokens of 5 or more characters with a digit, which context may show to be personal data.
# Signs count between letters or digits only, so that a full stop after a token isn't part of it.
_MIN_CANDIDATE = 5
_CANDIDATE = (rf"(?<![\w.+-])(?=[A-Za-z0-9.+-]{{{_MIN_CANDIDATE}}})(?=[A-Za-z.+-]*+[0-9])"
              r"[A-Za-z0-9]++(?:[.+-]++[A-Za-z0-9]++)*+")
_MARK, _OTHER = "\x01", "\x02"
# Pieces of a text that are searched together; even, so that each group starts with text outside matches.
_GROUP = 512


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # At most 255: leading zeros, then up to three digits.
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less 9 if above 9.
        numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
        return F.length(digits).between(14, 19) & (F.aggregate(numbers, F.lit(0), lambda a, b: a + b) % 10 == 0)
    if kind == "context":
        return (F.length(value) >= _MIN_CANDIDATE) & value.rlike("[0-9]")
    return F.lit(True)


def _context(piece: Column) -> Column:
    """The end of a piece of text, from its last two words on, however long they are."""
    near = F.right(piece, F.lit(_NEAR))
    return (F.when((F.length(piece) <= _NEAR) | near.rlike(rf"\s{_TWO_WORDS}"), near)
            .otherwise(F.regexp_extract(piece, rf"(?<!\S){_TWO_WORDS}", 0)))


def _no_spans() -> Column:
    return F.expr("cast(array() AS array<struct<start:int,end:int,kind:string,value:string,before:string>>)")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as an array of (start, end, kind, value, before).

    The matches are set off by a mark (which the text itself is cleared of) and
    the text is cut there: pieces alternate between other text and matches, and
    their lengths add up to the offsets.  Pieces are taken in groups, because
    appending to one long array would copy it each time.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece.alias("value"),
                        state["before"].alias("before"))
        return F.struct(end.alias("at"), F.when(state["is_match"], F.lit("")).otherwise(_context(piece)).alias("before"),
                        (~state["is_match"]).alias("is_match"),
                        F.when(state["is_match"] & _valid(kind, piece), F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    def spans(group: Column) -> Column:
        start = F.struct(group["at"].alias("at"), F.lit("").alias("before"), F.lit(False).alias("is_match"), _no_spans().alias("found"))
        return F.aggregate(group["pieces"], start, step, lambda state: state["found"])

    def placed(groups: Column) -> Column:
        """The groups with their offsets."""
        lengths = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda n, p: n + F.length(p)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda all_, n: F.concat(all_, F.array(F.element_at(all_, -1) + n)))
        return _let(starts, lambda at: F.transform(groups, lambda g, i: F.struct(at[i].alias("at"), g.alias("pieces"))))

    def grouped(pieces: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(_GROUP)), lambda i: F.slice(pieces, i, F.lit(_GROUP)))

    return F.flatten(F.transform(_let(_let(F.split(marked, _MARK, -1), grouped), placed), spans))


def _found(text: Column, kind: str, pattern: str) -> Column:
    possible = text.contains(_NEEDS.get(kind, "")) & text.rlike("[0-9@]")
    return F.when(possible, _matches(text, pattern, kind)).otherwise(_no_spans())


def _scored(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """Instances beyond the seeds that high-scoring patterns introduce: ``pattern`` and ``value``."""
    graph = (seeds.select("pattern", "value", F.lit(True).alias("seed"))
             .unionByName(others.select("pattern", "value", F.lit(False).alias("seed")))
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    enough = graph.where("seed").groupBy("pattern").count().where(F.col("count") >= MIN_SEEDS).select("pattern")
    graph = saved(join_small(graph, saved(enough, "personal-patterns"), "pattern")
                  .withColumn("score", F.col("seed").cast("double")), "personal-graph")
    for _ in range(ROUNDS):
        patterns = graph.groupBy("pattern").agg(F.avg("score").alias("pattern_score"))
        known = graph.select("pattern", "value", "seed").join(patterns, "pattern")
        instances = known.groupBy("value").agg(F.avg("pattern_score").alias("of_patterns"))
        graph = saved(known.join(instances, "value").select(
            "pattern", "value", "seed", "pattern_score",
            F.when(F.col("seed"), 1.0).otherwise(F.col("of_patterns")).alias("score")), "personal-graph")
    return graph.where(~F.col("seed") & (F.col("pattern_score") >= MIN_SCORE) & (F.col("score") >= MIN_SCORE)).select("pattern", "value")


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every document: ``doc_id`` and ``spans``.

    ``spans`` is an array of (start, end, kind, value), ordered by start and
    then by kind as in ``KINDS``.  Offsets count code points, the end is
    exclusive.  A NULL or empty text has no spans.  One row comes back per input
    row; rows with the same text get the same spans.  Other columns are ignored.
    """
    text_ = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(doc_id).alias("doc_id"), text_.alias("text"))
    formats = [_found(F.col("text"), kind, pattern) for kind, pattern in PATTERNS.items()]
    found = saved(docs.select("doc_id", F.xxhash64("text", F.length("text")).alias("version"), F.concat(*formats).alias("known"),
                              _found(F.col("text"), "context", _CANDIDATE).alias("candidates")), "personal-spans")

    def occurrences(spans: str) -> DataFrame:
        # The two words before a span, up to the span itself.
        left = F.regexp_extract(F.lower("s.before"), r"(?<!\S)(\S++\s++\S++)\s*+$", 1)
        return (found.select("version", F.explode(spans).alias("s"), "known")
                .select("version", "s.start", "s.end", "s.value", left.alias("pattern"), "known").where("pattern <> ''"))

    apart = ~F.exists("known", lambda k: (k["start"] < F.col("end")) & (F.col("start") < k["end"]))
    others = occurrences("candidates").where(apart).drop("known")
    discovered = saved(_scored(occurrences("known"), others), "personal-instances")
    new = saved(join_small(others, discovered, ["pattern", "value"]).distinct().groupBy("version").agg(
        F.collect_list(F.struct("start", "end", F.lit("context").alias("kind"), "value")).alias("new")), "personal-context")

    known = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    order = F.transform(F.concat(known, F.coalesce("new", F.filter(known, lambda _: F.lit(False)))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s.alias("span")))
    return (join_small(found, new, "version", "left")
            .select("doc_id", F.transform(F.array_sort(order), lambda s: s["span"]).alias("spans")))
