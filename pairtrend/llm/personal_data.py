"""Finding personal data in texts with SQL functions alone.

Electronic addresses, network addresses, card and phone numbers have strict forms
and are found by pattern.  Other words with digits or an at sign are candidates, and so
are capitalised words that a list of names and places knows, that end like a street or
that follow words such as "my name is".  Labelers (patterns, word lists and the words
before) vote on each, expectation maximisation estimates how far each labeler can be
trusted from how they agree over the whole corpus, and a naive Bayes classifier learns
from the weighted votes which candidates are personal, also where few labelers say
anything.  Numbers and names are judged apart, each by labelers of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.storage import id_and_text, stored

_BUCKETS = 1024
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
# A match can only begin where its first run of characters does, or right behind
# the match before; possessive repeats keep the search linear in very long runs.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Common given names of English, German, French and Spanish speakers.
GIVEN_NAMES = (
    "Alexander", "Alice", "Andrea", "Andrew", "Angela", "Anna", "Anne", "Anthony", "Antoine", "Antonio", "Barbara",
    "Carlos", "Carmen", "Catherine", "Charles", "Christian", "Christine", "Claudia", "Daniel", "David", "Diego",
    "Elena", "Elizabeth", "Emily", "Emma", "Fernando", "Francisco", "François", "Friedrich", "George", "Hans", "Heinrich",
    "Helen", "Isabel", "Isabelle", "Jacques", "James", "Javier", "Jean", "Jennifer", "Jessica", "Johannes", "John", "José",
    "Joseph", "Juan", "Julia", "Jürgen", "Karen", "Karl", "Katharina", "Klaus", "Laura", "Linda", "Louise", "Lucía", "Luis",
    "Manuel", "Margaret", "María", "Maria", "Marie", "Martin", "Mary", "Matthew", "Michael", "Miguel", "Monika", "Nathalie",
    "Nicolas", "Olivia", "Pablo", "Patricia", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Rachel", "Richard", "Robert",
    "Sabine", "Samuel", "Sandra", "Sarah", "Sophie", "Stefan", "Stephen", "Susan", "Thomas", "Ursula", "William", "Wolfgang")
#: Large cities where these languages are spoken.
PLACES = (
    "Barcelona", "Berlin", "Bogotá", "Bordeaux", "Boston", "Brussels", "Buenos Aires", "Chicago", "Dublin", "Frankfurt",
    "Geneva", "Hamburg", "Houston", "Köln", "Lima", "London", "Los Angeles", "Lyon", "Madrid", "Manchester", "Marseille",
    "Melbourne", "Mexico City", "Montréal", "München", "New York", "Paris", "San Francisco", "Santiago", "Seattle", "Sevilla",
    "Stuttgart", "Sydney", "Toronto", "Toulouse", "Valencia", "Vienna", "Wien", "Zürich")
_STREET = r"(?:\p{Lu}\p{L}*(?:straße|strasse|gasse)|\p{Lu}\p{L}*+ (?:Street|Road|Avenue|Lane))(?!\p{L})"
_CALLED = ("name is", "called", "Mr", "Mr.", "Mrs", "Mrs.", "Ms", "Ms.", "Dr", "Dr.", "Herr", "Frau", "Señor", "Señora", "Monsieur",
           "Madame", "lives in", "born in", "heiße", "wohnt in", "llamo", "vive en", "appelle", "habite à")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], first: int) -> Column:
    """What ``merge`` makes of each entry of a list of integers and all before it.

    SQL functions copy a list to add an entry, so entries are merged in blocks of about
    the square root of their number, and then the blocks.
    """
    def along(some: Column) -> Column:
        return F.aggregate(some, F.array().cast("array<int>"), lambda found, one: F.concat(
            found, F.array(merge(F.coalesce(F.get(found, F.size(found) - 1), F.lit(first)), one))))

    def joined(blocks: Column) -> Column:
        ends = F.concat(F.array(F.lit(first)), along(F.transform(blocks, lambda block: F.element_at(block, -1))))
        return F.flatten(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), lambda block, before: F.transform(
            block, lambda one: merge(before, one))))

    def in_blocks(every: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(every))).cast("int")
        starts = F.sequence(F.lit(1), F.size(every), size)
        return F.when(F.size(every) > 0, _let(F.transform(starts, lambda at: along(F.slice(every, at, size))), joined)).otherwise(
            F.array().cast("array<int>"))

    return _let(values, in_blocks)


def _spans(text: Column, pattern: str, likely: Column) -> Column:
    """All matches with their code point offsets and up to 30 characters before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.zip_with(values, F.split(text, pattern, -1), lambda value, gap: F.struct(
        value.alias("value"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(30)).alias("before")))

    def placed(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda one: one["gap"] + F.char_length(one["value"])), lambda x, y: x + y, 0)
        return F.zip_with(matches, ends, lambda one, end: F.struct(
            (end - F.char_length(one["value"])).alias("start"), end.alias("end"), one["value"], one["before"]))

    found = _let(F.filter(both, lambda one: one["value"].isNotNull()), placed)
    return F.when(likely, found).otherwise(F.array().cast(_SPAN))


def spans_apart(spans: Column, taken: Column) -> Column:
    """The ``spans`` that share no character with any ``taken`` one, in order."""
    last = 2 ** 31 - 1
    marked = F.transform(taken, lambda one: F.struct(one["start"], one["end"], F.lit(None).cast("string").alias("value"),
                                                     F.lit(None).cast("string").alias("before")))

    def alone(every: Column) -> Column:
        ends = F.transform(every, lambda one: F.when(one["value"].isNull(), one["end"]).otherwise(0))
        starts = F.transform(F.reverse(every), lambda one: F.when(one["value"].isNull(), one["start"]).otherwise(last))
        near = F.zip_with(running(ends, F.greatest, 0), F.reverse(running(starts, F.least, last)),
                          lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        return F.filter(F.zip_with(every, near, lambda one, other: F.when(
            one["value"].isNotNull() & (other["end"] <= one["start"]) & (one["end"] <= other["start"]), one)), F.isnotnull)

    return F.when((F.size(spans) == 0) | (F.size(taken) == 0), spans).otherwise(
        _let(F.sort_array(F.concat(marked, spans)), alone))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda sum_, place: sum_ + worth(place))
    return F.char_length(digits).between(13, 19) & (total % 10 == 0)


#: Kinds with a strict form: pattern, what a text must contain, what a match must pass.
STRICT: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    "email": (_EMAIL, lambda text: F.contains(text, F.lit("@")), lambda value: F.lit(True)),
    "ip": (_IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (_CARD, lambda text: text.rlike("[0-9]"), lambda value: _passes_luhn(_digits(value))),
    "phone": (_PHONE, lambda text: text.rlike(r"\+[0-9]"), lambda value: F.char_length(_digits(value)).between(9, 15)),
}


def _vote(yes: Column, no: Column | None = None) -> Column:
    vote = F.when(yes, "1")
    return (vote if no is None else vote.when(no, "0")).otherwise("-")


def votes(value: Column, before: Column) -> list[Column]:
    """What each labeler says of a candidate: "1" personal, "0" not, "-" nothing."""
    digits, near = F.char_length(_digits(value)), F.lower(before)
    return [
        _vote(digits >= 7, digits <= 4),
        _vote(value.rlike(r"^[(\"']*[0-9a-fA-F]{16,}[)\"'.,;]*$"), value.rlike(r"^[0-9]{1,4}[.,;:%)]*$")),
        _vote(value.rlike(r"(?i)@|mail|\.com\b|\.org\b|\.net\b")),
        _vote(near.rlike(r"\b(phone|tel|call|mail|contact|address|token|secret|password|key|account|passport|born|"
                         r"telefon|konto|adresse|correo|cuenta|courriel|compte)\b"),
              near.rlike(r"\b(version|license|licence|copyright|page|chapter|section|year|about)\b")),
        _vote(value.rlike(r"^\(?[0-9]{3}\)?[-.][0-9]{3,4}"), value.rlike(r"^(1[89]|20)[0-9]{2}\W*$")),
    ]


def labeler_accuracies(counts: dict[str, int], rounds: int = 60) -> tuple[float, list[dict[str, float]]]:
    """Like ``labeler_weights``, for labelers whose silence says nothing.

    A list of names is silent about every place, so only the votes that labelers cast
    count, and each is as often right when it says yes as when it says no.
    """
    size = len(next(iter(counts), ""))
    prior, trust = 0.0, [1.5] * size
    side = {"1": 1, "0": -1, "-": 0}
    for _ in range(rounds if counts else 0):
        right, cast, total = [1.5] * size, [2.0] * size, [1.0, 1.0]
        for said, count in counts.items():
            odds = prior + sum(weight * side[vote] for weight, vote in zip(trust, said))
            chance = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
            total[0] += count * chance
            total[1] += count * (1 - chance)
            for i, vote in enumerate(said):
                if vote != "-":
                    cast[i] += count
                    right[i] += count * (chance if vote == "1" else 1 - chance)
        prior = math.log(total[0] / total[1])
        trust = [math.log(yes / (all_ - yes)) for yes, all_ in zip(right, cast)]
    return prior, [{"1": weight, "0": -weight, "-": 0.0} for weight in trust]


def _one_of(words: Sequence[str]) -> str:
    return "(?:" + "|".join(re.escape(word) for word in sorted(words, key=lambda word: (-len(word), word))) + ")"


def name_pattern(names: Sequence[str], places: Sequence[str]) -> str:
    """Capitalised words that begin with a listed one, end like a street or follow a word for being called."""
    known = _one_of([*names, *places])
    return (rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{known}(?![\p{{L}}\p{{N}}])|{_STREET}|(?<={_one_of(_CALLED)} )\p{{Lu}}\p{{L}}++)"
            r"(?: \p{Lu}[\p{L}']++){0,3}")


def name_votes(value: Column, before: Column, names: Sequence[str], places: Sequence[str]) -> list[Column]:
    """What each labeler says of a possible name: "1" personal, "0" not, "-" nothing."""
    return [
        _vote(value.rlike(rf"^{_one_of(names)}(?!\p{{L}})")),
        _vote(value.rlike(rf"^{_one_of(places)}(?!\p{{L}})|{_STREET}")),
        _vote(before.rlike(rf"(?<!\p{{L}}){_one_of(_CALLED)} $"), before.rlike(r"(?i)\b(the|a|an|der|die|das|el|la|le|les) $")),
        _vote(value.rlike(" "), ~value.rlike(" ") & before.rlike(r"(^|[.!?]\s+)$")),
    ]


def labeler_weights(counts: dict[str, int], rounds: int = 60) -> tuple[float, list[dict[str, float]]]:
    """Log odds of a candidate being personal: at first, and for each labeler's vote.

    ``counts`` has the number of candidates for each string of votes, so its size
    depends on the number of labelers alone.
    """
    size = len(next(iter(counts), ""))
    prior = 0.0
    weights = [{"1": 1.5, "0": -1.5, "-": 0.0} for _ in range(size)]
    for _ in range(rounds if counts else 0):
        sums = [{vote: [0.5, 0.5] for vote in "10-"} for _ in range(size)]
        total = [1.0, 1.0]
        for said, count in counts.items():
            odds = prior + sum(weights[i][vote] for i, vote in enumerate(said))
            yes = count / (1 + math.exp(-max(-30.0, min(30.0, odds))))
            for side, part in ((0, yes), (1, count - yes)):
                total[side] += part
                for i, vote in enumerate(said):
                    sums[i][vote][side] += part
        prior = math.log(total[0] / total[1])
        weights = [{vote: math.log(yes / total[0]) - math.log(no / total[1]) for vote, (yes, no) in one.items()}
                   for one in sums]
    return prior, weights


def _features(value: Column, before: Column, said: Column) -> Column:
    shape = F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), r"\p{L}+", "a")
    word = F.lower(F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1))
    size = F.least(F.char_length(_digits(value)), F.lit(20)).cast("string")
    return F.transform(F.array(F.concat(F.lit("shape "), shape), F.concat(F.lit("word "), word),
                               F.concat(F.lit("size "), size), F.concat(F.lit("votes "), said)),
                       lambda feature: F.pmod(F.xxhash64(feature), F.lit(_BUCKETS)).cast("int"))


def _personal(candidates: DataFrame, judge: Callable[[dict[str, int]], tuple[float, list[dict[str, float]]]],
              ) -> Callable[[Column], Column]:
    """Whether a candidate is personal, learnt from the ``votes`` and ``features`` of all of them."""
    prior, weights = judge(dict(map(tuple, candidates.groupBy("votes").count().collect())))
    odds = F.lit(prior)
    for place, weight in enumerate(weights):
        vote = F.substring("votes", place + 1, 1)
        odds = odds + F.when(vote == "1", weight["1"]).when(vote == "0", weight["0"]).otherwise(weight["-"])
    learnt = (candidates.withColumn("yes", 1 / (1 + F.exp(-odds))).select("yes", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")).collect())
    every = [sum(row.yes for row in learnt) + 1, sum(row.no for row in learnt) + 1]
    usual = every[0] / sum(every)  # rare features are drawn towards what is usual, however rare one side is
    log_odds = [0.0] * _BUCKETS
    for row in learnt:
        log_odds[row.feature] = math.log((row.yes + usual) / (row.no + 1 - usual)) - math.log(every[0] / every[1])
    table = F.lit(log_odds)
    return lambda one: F.aggregate(one["features"], F.lit(math.log(every[0] / every[1])),
                                   lambda sum_, feature: sum_ + F.element_at(table, feature + 1)) > 0


def personal_data(documents: DataFrame, names: Sequence[str] = GIVEN_NAMES, places: Sequence[str] = PLACES) -> DataFrame:
    """The spans of personal data in each text.

    Returns ``doc_id``, ``email``, ``ip``, ``card``, ``phone``, ``other`` and ``name``,
    each a list of ``start`` and ``end`` in code points, the end exclusive.  ``other``
    has the words with digits or an at sign, and ``name`` the names of persons, places
    and streets, that the classifier takes for personal and that touch no span of
    another kind.  Null texts are empty; rows without an id are left out; rows that
    repeat an id stay separate.
    """
    text = F.coalesce("text", F.lit(""))

    def matches(pattern: str, likely: Callable[[Column], Column], passes: Callable[[Column], Column]) -> Column:
        return F.filter(_spans(text, pattern, likely(text)), lambda one: passes(one["value"]))

    strict = [matches(*form).alias(kind) for kind, form in STRICT.items()]
    bare = lambda spans: F.transform(spans, lambda x: F.struct(x["start"], x["end"]))
    named = name_pattern(names, places)
    found = id_and_text(documents).select(
        "doc_id", *strict, _spans(text, _CANDIDATE, text.rlike("[0-9@]")).alias("other"),
        _spans(text, named, text.rlike(named)).alias("name"))

    taken = F.concat(*[F.col(kind) for kind in STRICT])

    def described(labelers: Callable[[Column, Column], list[Column]]) -> Callable[[Column], Column]:
        def describe(one: Column) -> Column:
            said = F.concat(*labelers(one["value"], one["before"]))
            return F.struct(one["start"], one["end"], said.alias("votes"),
                            _features(one["value"], one["before"], said).alias("features"))
        return describe

    found = stored(found.select(
        "doc_id", *[bare(F.col(kind)).alias(kind) for kind in STRICT],
        F.transform(spans_apart(F.col("other"), taken), described(votes)).alias("other"),
        F.transform(spans_apart(F.col("name"), F.concat(taken, F.col("other"))),
                    described(lambda value, before: name_votes(value, before, names, places))).alias("name")), "spans")
    for kind, judge in (("other", labeler_weights), ("name", labeler_accuracies)):
        personal = _personal(found.select(F.explode(kind).alias("one")).select("one.votes", "one.features"), judge)
        found = found.withColumn(kind, bare(F.filter(kind, personal)))
    return found


def span_text(kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, kind by kind, joined by commas."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda one: F.concat_ws(":", F.lit(kind), one["start"], one["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")
