"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

All steps are expressions on each row, the trained forest included, so a scan
reads every text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.operators.fence import fence

CHARACTER = r"[A-Za-z0-9+/_\-]"


def _value(least: int) -> str:
    """A whole run of characters with its padding, unless it is itself a name: NAME=value or NAME="value"."""
    return f"{CHARACTER}{{{least},}}+={{0,2}}+(?!(?<==)[\"']?{CHARACTER})"


NAMES = "key|token|secret|passw|pwd|auth|credential|private|bearer"
# A secret's name and what stands between it and its value.
LEAD = f"(?i:{NAMES})" + r"[A-Za-z0-9_\-]{0,24}[\"']?\s{0,3}(?::=|=>|[=:])\s{0,3}(?:(?i:bearer|basic|token)\s{1,3})?[\"']?"
# What stands before a password in an address such as scheme://user:password@host.
LOGIN = r"://[^\s:/@\"']{1,60}:"
# Short strings, and those with other signs, count only after a secret's name or in a login, which is then part of the match.
NAMED = f"{LEAD}(?:(?<=[\"'])[^\\s\"']{{6,100}}(?=[\"'])|{_value(6)})|{LOGIN}[^\\s/@\"']{{6,100}}(?=@)"
# Files written into a text as base64 are no secrets.
CANDIDATE = f"{NAMED}|(?<!{CHARACTER})(?<!;base64,)(?={CHARACTER}{{16}})(?!{CHARACTER}{{0,60}}{LEAD}{CHARACTER}){_value(16)}"
# Beginnings that services give to their keys.
PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "glpat-", "eyJ")
# Characters around a candidate that count as its neighbourhood.
BEFORE, AFTER = 40, 12
REPLACEMENT = "[SECRET]"
# Matches whose positions are added up together.
BLOCK = 200
TREES, DEPTH = 24, 5
# Frequent fragments of words in the languages of the corpus; random strings have few of them.
FRAGMENTS = (
    "tion ing and the ent ion her for tha nth int ere ter est ers ati hat ate all eth hes ver his oft ith ess con "
    "ein ich der sch die und den cht gen ung che nde ten ier eit lich heit keit pro que ado ent ien les des eur ait "
    "out our eau elle ment ous est par ión ado con los las nte aba ido er th on an re he in en at es or is it ar te "
    "se ou le un ch ge de el la ra al ri ro ti li sh nd ed ly ea ha st wh"
).split()
FEATURES = ("length", "digits", "transitions", "case_changes", "dictionary", "assigned", "named", "quoted", "test_path", "words", "prefixed")


def _share(text: Column, pattern: str) -> Column:
    """The share of the characters of ``text`` that matches of ``pattern`` cover."""
    left = F.length(F.regexp_replace(text, pattern, ""))
    return 1 - left / F.greatest(F.length(text), F.lit(1))


def features(candidate: Column, before: Column, after: Column, path: Column) -> dict[str, Column]:
    """What the forest looks at: the string itself, the words around it and where the text comes from."""
    length = F.greatest(F.length(candidate), F.lit(1))
    fragments = "|".join(sorted(FRAGMENTS, key=len, reverse=True))
    name = f"(?i)({NAMES})" + r"[\w\-]*\W*(basic\s+)?$"
    return {
        "length": F.length(candidate).cast("double"),
        "digits": _share(candidate, "[0-9]"),
        "transitions": F.regexp_count(candidate, F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")) / length,
        "case_changes": F.regexp_count(candidate, F.lit("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")) / length,
        "dictionary": _share(F.lower(candidate), fragments),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "named": before.rlike(f"{name}|{LOGIN}$").cast("double"),
        "quoted": (before.rlike("[\"']$") & after.rlike("^[\"']")).cast("double"),
        "test_path": F.coalesce(path.rlike("(?i)test|example|sample|mock"), F.lit(False)).cast("double"),
        "words": _share(before, "[a-z]{2,}"),
        "prefixed": candidate.rlike(f"^({'|'.join(PREFIXES)})").cast("double"),
    }


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def candidates(text: Column) -> Column:
    """An array of all candidates of a text, each with its position (from 1) and neighbourhood.

    The work grows in proportion to the text, however many candidates it has.
    """
    places_of = "array<struct<candidate:string,start:int>>"

    def add(known: Column, c: Column) -> Column:
        start = known["end"] + F.length(c["gaps"])
        lead = F.regexp_extract(c["found"], f"^(?:{LEAD}|{LOGIN})(?=[^\\s\"']{{6,}}$)", 0)
        value = F.substring(c["found"], F.length(lead) + 1, F.length(c["found"]))
        place = F.struct(value.alias("candidate"), (start + F.length(lead)).alias("start"))
        return F.struct((start + F.length(c["found"])).alias("end"), F.concat(known["places"], F.array(place)).alias("places"))

    def placed(cut: Column) -> Column:
        # Positions add up within blocks, then over blocks: one long array would be copied for every match.
        none = F.struct(F.lit(0).alias("end"), F.array().cast(places_of).alias("places"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(cut) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda k: F.aggregate(F.slice(cut, k * BLOCK + 1, BLOCK), none, add))
        return F.when(F.size(cut) > 0, _with(blocks, joined)).otherwise(F.array().cast(places_of))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(1)), lambda known, b: F.concat(known, F.array(F.element_at(known, -1) + b["end"])))

        def moved(starts: Column) -> Column:
            return F.flatten(F.transform(blocks, lambda b, k: F.transform(b["places"], lambda c: F.struct(
                c["candidate"].alias("candidate"), (c["start"] + F.get(starts, k)).alias("start")
            ))))

        return _with(starts, moved)

    def seen(wide: Column, c: Column) -> Column:
        def part(first: Column, length: Column) -> Column:
            return F.decode(F.substring(wide, 4 * first - 3, 4 * length), "UTF-32")

        at, start = c["start"], F.greatest(c["start"] - BEFORE, F.lit(1))
        return F.struct(
            c["candidate"].alias("candidate"),
            at.alias("start"),
            part(start, at - start).alias("before"),
            part(at + F.length(c["candidate"]), F.lit(AFTER)).alias("after"),
        )

    # What lies between the matches gives their positions; nothing follows the last gap.
    found, gaps = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)
    cut = F.filter(F.arrays_zip(found.alias("found"), gaps.alias("gaps")), lambda c: c["found"].isNotNull())

    def neighbourhoods(cut: Column) -> Column:
        # Four bytes a character, so that a neighbourhood is found without reading all text before it.
        wide = F.encode(F.when(F.size(cut) > 0, text).otherwise(""), "UTF-32")
        return _with(wide, lambda w: F.transform(placed(cut), lambda c: seen(w, c)))

    return _with(cut, neighbourhoods)


def training_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Findings whose labels are known because they are made up: candidate, before, after, path and is_secret.

    Secrets are random strings and passwords given to a name, bearer tokens, keys
    with a service's prefix and mixed strings that stand alone; the others are
    hashes, numbers and identifiers that prose mentions, words and placeholders.
    """
    def number(salt: str, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(below)).cast("int")

    def pick(options: list, salt: str) -> Column:
        return F.element_at(F.array(*(o if isinstance(o, Column) else F.lit(o) for o in options)), number(salt, len(options)) + 1)

    def first(text: Column, length: Column) -> Column:
        return F.substring(text, F.lit(1), length)

    text = F.col("id").cast("string")
    sha, md = F.sha1(F.concat(text, F.lit("a"))), F.md5(F.concat(text, F.lit("b")))
    mixed = F.regexp_replace(F.base64(F.unhex(F.sha2(text, 256))), "=+$", "")
    some, few = number("n", 24) + 16, number("few", 10) + 6
    parts = [f for f in FRAGMENTS if len(f) > 1 and f.isascii()]
    # The strings that others are made of are columns of their own, which keeps the generated code small.
    made = {"sha": sha, "md": md, "mixed": mixed, "words": F.concat(*(pick(parts, f"w{k}") for k in range(9)))}
    rows = fence(spark.range(count).select("id", *(c.alias(n) for n, c in made.items())))
    sha, md, mixed, words = map(F.col, made)
    # Words of no known language: hexadecimal digits written as letters.
    strange = F.translate(first(md, some), "0123456789abcdef", "aeioutnrslhdcmpg")
    password = F.concat(F.initcap(first(words, number("p", 7) + 4)), (number("d", 9990) + 10).cast("string"))
    digits = F.translate(first(md, few + 6), "abcdef", "123456")
    name = pick(["token", "api_key", "SECRET", "password", "auth_token", "TOKEN", "private_key", "aws_secret", "API_KEY"], "name")
    prose = pick(["see the commit ", "the file has checksum ", "and then there was ", "in order of ", "Ref ", "id = ", "url: ", "AND THE "], "prose")
    lead = pick(["the thing was in ", "and for that ", "", "config\n", "ANDING THE ", "export ", "https://web/?"], "lead")
    given = F.concat(lead, name, pick([" = ", "=", "=", ": ", " := "], "sign"), pick(['"', "'", "", ""], "quote"))
    signs = F.concat(pick(["!", "p@", "#", "$x"], "sign1"), password, pick(["!", "#7", "%", "&z"], "sign2"))
    login = F.concat(lead, pick(["postgres://admin:", "mysql://root:", "https://user:", "redis://app:"], "login"))
    dotted = F.concat(first(words, few), pick([".", ".", "://"], "dot"), pick(parts, "d1"), F.lit("."), pick(parts, "d2"))
    bearer = F.concat(lead, pick(["Authorization: Bearer ", "authorization: bearer ", "Bearer "], "bearer"))
    random = pick([sha, F.upper(sha), md, mixed, first(mixed, some)], "random")
    service = F.concat(pick(list(PREFIXES), "prefix"), pick([F.upper(first(sha, F.lit(16))), first(mixed, some), mixed], "rest"))
    capital = F.initcap(strange)
    sign = pick(["-", "_", "/"], "join")
    slug = F.concat(first(words, few), sign, first(strange, few), sign, pick(parts, "end"))
    # Candidate, what stands before it and whether it is a secret.
    kinds = [
        (random, given, True),
        (random, given, True),
        (first(pick([mixed, md], "short"), few), given, True),
        (password, given, True),
        (random, bearer, True),
        (signs, pick([given, login], "open"), True),
        (pick([password, first(mixed, few)], "login2"), login, True),
        (dotted, given, False),
        (service, pick([prose, given], "where"), True),
        (first(mixed, some + 4), prose, True),
        (pick([sha, md, F.upper(sha)], "hash"), prose, False),
        (pick([strange, capital, F.upper(strange)], "strange"), prose, False),
        (pick([words, F.initcap(words), F.upper(words)], "words"), prose, False),
        (pick([words, F.upper(words)], "placeholder"), given, False),
        (first(pick([words, strange, capital], "word"), few), given, False),
        (slug, pick([prose, given], "where"), False),
        (pick([digits, F.concat(digits, first(digits, F.lit(4)))], "digits"), prose, False),
    ]
    kind = pick([F.struct(c.alias("candidate"), b.alias("before"), F.lit(float(s)).alias("is_secret")) for c, b, s in kinds], "kind")
    quote = F.regexp_extract("before", "[\"']$", 0)
    return fence(rows.select("id", F.inline(F.array(kind)))).select(
        "candidate",
        "before",
        F.concat(quote, pick([" and the", ". In", "\nthe", ", of", "&page=2", ""], "after")).alias("after"),
        pick(["src/app", "web", "docs"], "path").alias("path"),
        "is_secret",
    )


def train(findings: DataFrame, seed: int = 5) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings, a table with the columns that ``training_findings`` returns."""
    known = features(*(F.coalesce(c, F.lit("")) for c in ("candidate", "before", "after", "path")))
    rows = findings.filter("is_secret is not null").select(*(c.alias(n) for n, c in known.items()), "is_secret")
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_secret", numTrees=TREES, maxDepth=DEPTH, seed=seed)
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))


def _tree(lines: Iterator[str], known: dict[str, Column]) -> Column:
    """One tree as nested conditions, from the model's own description of it."""
    words = next(lines).strip("() ").replace("(", "").split()
    if words[0] == "Predict:":
        return F.lit(float(words[1]))
    low = _tree(lines, known)
    next(lines)
    return F.when(known[FEATURES[int(words[2])]] <= float(words[4]), low).otherwise(_tree(lines, known))


def forest_score(model: RandomForestClassificationModel, known: dict[str, Column]) -> Column:
    """The share of trees that call a candidate a secret."""
    trees = [_tree(iter(t.toDebugString.splitlines()[1:]), known) for t in model.trees]
    return sum(trees[1:], trees[0]) / len(trees)


def find_secrets(text: Column, path: Column, model: RandomForestClassificationModel, least: float = 0.5) -> Column:
    """An array of the secrets of a text: start (from 1), candidate and score; empty for a null or empty text.

    Each place of a string is judged by its own neighbourhood.
    """
    def measured(c: Column) -> Column:
        known = features(c["candidate"], c["before"], c["after"], path)
        return F.struct(c["start"].alias("start"), c["candidate"].alias("candidate"), *(v.alias(k) for k, v in known.items()))

    def judged(c: Column) -> Column:
        return F.struct(c["start"].alias("start"), c["candidate"].alias("candidate"), forest_score(model, {k: c[k] for k in FEATURES}).alias("score"))

    found = F.transform(F.transform(candidates(text), measured), judged)
    return F.coalesce(F.filter(found, lambda c: c["score"] >= least), F.array().cast("array<struct<start:int,candidate:string,score:double>>"))


def redact(text: Column, secrets: Column) -> Column:
    """The text with every occurrence of its secrets replaced, longer ones first as they may hold others."""
    found = F.transform(secrets, lambda s: F.struct(F.length(s["candidate"]).alias("length"), s["candidate"].alias("candidate")))
    return F.aggregate(F.sort_array(F.array_distinct(found), False), text, lambda t, s: F.replace(t, s["candidate"], F.lit(REPLACEMENT)))
