"""Personal data in texts: strict formats, and look-alikes that a model accepts.

Generous patterns propose candidates. Those that meet a strict format are
always reported. Written the way look-alikes are, they also teach boosted trees
what real ones look like by form and context, against candidates that clearly
are something else. Look-alikes are reported when the trees' score passes the
threshold of their kind, set on all known candidates that the trees have not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rowtide.storage import write_table

KINDS = ("email", "ip", "card", "phone")
#: About how many candidates the trees learn from, two thirds of them at most; the others set the thresholds.
SAMPLE = 20_000
PRECISION = 0.99

_LOCAL = "A-Za-z0-9._%+-"
#: Possessive forms of the strict formats (they never back-track), then generous look-alikes.
#: A match begins where a run of its characters begins or the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "email look-alike": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++",
    "phone look-alike": r"(?<![0-9+.-])\(?[0-9]{2,4}+\)?(?:[ ./-]{1,2}+[0-9]{2,5}+){2,4}+(?![0-9])",
}
FEATURES = ("size", "digits", "letters", "marks", "dots", "groups", "last_group", "is_email", "is_ip", "is_card", "is_phone", "named_before", "letter_before", "letter_after")


def _matches(text: Column, name: str, pattern: str) -> Column:
    """Matches with the text between them: the pieces of a split are what lies between the matches."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(F.array(F.struct(between.alias("between"), found.alias("found"))), lambda x: F.transform(
        x["found"], lambda m, i: F.struct(
            F.lit(name).alias("pattern"), i.alias("place"), m.alias("match"), F.length(F.get(x["between"], i)).alias("gap"),
            F.right(F.get(x["between"], i), F.lit(24)).alias("before"), F.left(F.get(x["between"], i + 1), F.lit(1)).alias("after"))))[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double, and a double of two digits counts their sum."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _is_strict(pattern: Column, match: Column) -> Column:
    """Whether a match of a strict pattern also has valid numbers."""
    digits = _digits(match)
    parts = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: F.when(F.length(p) <= 3, F.coalesce(F.try_to_number(p, F.lit("999")), F.lit(0)) <= 255).otherwise(False))
    return (F.when(pattern == "email", True).when(pattern == "ip", small)
            .when(pattern == "card", F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False))
            .when(pattern == "phone", F.length(digits).between(8, 15)).otherwise(False))


def _disguise(kind: Column, match: Column) -> Column:
    """A strict find the way a look-alike is written; null for a kind without look-alikes."""
    spoken = F.regexp_replace(F.regexp_replace(match, "@", " (at) "), r"\.(?=[^()]*$)", " (dot) ")
    return (F.when(kind == "email", spoken).when(kind == "phone", F.regexp_replace(match, r"^\+(?:[0-9]{1,3}[ .-]+)?", ""))
            .when(kind == "card", F.regexp_replace(match, "[ -]?[0-9]$", "")))


def _is_other(pattern: Column, match: Column) -> Column:
    """Whether a candidate that is not strict clearly is no personal data of its kind."""
    digits = _digits(match)
    date = match.rlike(r"^(?:(?:19|20)[0-9]{2}[ ./-](?:0[1-9]|1[0-2])[ ./-][0-3][0-9]|[0-3][0-9][ ./-][0-3][0-9][ ./-](?:19|20)[0-9]{2})$")
    address = match.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")
    return (F.when(pattern == "email look-alike", ~match.rlike("[^A-Za-z0-9-][A-Za-z]{2,}$"))
            .when(pattern == "phone look-alike", date | address | ~F.length(digits).between(7, 15))
            .when(pattern == "card", F.when(F.length(digits).between(13, 15), ~_passes_luhn(digits)).otherwise(True)).otherwise(True))


def candidates(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored tables of the documents (``rid`` and all columns but ``text``) and of their candidates.

    ``label`` is 1 for a strict find in disguise, which is there beside the find
    itself, 0 for what clearly is something else, and null for all others.
    """
    text = F.coalesce("text", F.lit(""))
    numeric, email = text.rlike("[0-9][ ().-]?[0-9]"), text.contains("@")
    asks = {"email": email, "phone": text.rlike(r"\+[0-9]"), "email look-alike": text.rlike(r"[(\[](?:at|AT)[)\]]")}
    none = F.array().cast("array<struct<pattern:string,place:int,match:string,gap:int,before:string,after:string>>")
    lists = [F.when(asks.get(name, numeric), _matches(text, name, pattern)).otherwise(none) for name, pattern in PATTERNS.items()]
    others = [c for c in docs.columns if c != "text"]
    stored = write_table(spark, docs.select(F.monotonically_increasing_id().alias("rid"), *others, F.concat(*lists).alias("found")), "candidates")
    rows = stored.select("rid", F.explode("found").alias("c")).select("rid", "c.*")
    so_far = W.partitionBy("rid", "pattern").orderBy("place")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    count = lambda chars: F.length(F.regexp_replace("match", f"[^{chars}]", ""))
    kind = F.split("pattern", " ")[0]
    rows = rows.withColumn("strict", _is_strict(F.col("pattern"), F.col("match")))
    label = F.when(~F.col("strict") & _is_other(F.col("pattern"), F.col("match")), 0.0)
    itself = F.struct("match", "strict", label.alias("label"))
    disguised = F.struct(_disguise(kind, F.col("match")).alias("match"), F.lit(False).alias("strict"), F.lit(1.0).alias("label"))
    forms = F.when(F.col("strict") & (kind != "ip"), F.array(itself, disguised)).otherwise(F.array(itself))
    rows = rows.withColumn("form", F.explode(forms)).drop("match", "strict").select("*", "form.*")
    rows = rows.select(
        "rid", kind.alias("kind"), "start", "end", "strict", "label",
        F.length("match").alias("size"), count("0-9").alias("digits"), count("A-Za-z").alias("letters"), count(r"@+().\-").alias("marks"), count(".").alias("dots"),
        F.length(F.regexp_extract("match", "[0-9]*$", 0)).alias("last_group"),
        F.regexp_count("match", F.lit("[0-9]+")).alias("groups"), *[(kind == k).cast("int").alias(f"is_{k}") for k in KINDS],
        F.lower("before").rlike("mail|phone|tel|call|mobile|card|visa|address|host|server|contact|fax").cast("int").alias("named_before"),
        F.col("before").rlike("[A-Za-z0-9_]$").cast("int").alias("letter_before"), F.col("after").rlike("^[A-Za-z0-9_]").cast("int").alias("letter_after"))
    return stored.drop("found"), write_table(spark, rows, "candidate-features")


def accept_look_alikes(found: DataFrame) -> DataFrame:
    """Candidates that are neither strict nor labelled but score at least the threshold of their kind.

    The trees learn from labelled candidates chosen by hash. All other labelled
    ones set the thresholds: each is the lowest score at which `PRECISION` of
    those accepted are real. A kind without such a score gets no look-alikes,
    and none does if all labels are alike.
    """
    known = found.filter("label is not null")
    n = known.count()
    learns = F.pmod(F.xxhash64("rid", "start", "end", "kind"), F.lit(3 << 30)) < min(2 << 30, (3 << 30) * SAMPLE // max(n, 1))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = write_table(found.sparkSession, known.filter(learns), "candidate-sample")
    labels = sample.agg(F.min("label"), F.max("label")).first()
    if labels[0] == labels[1]:
        return found.filter("false")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(vectors.transform(sample).select("features", "label"))
    score = lambda rows: model.transform(vectors.transform(rows)).withColumn("score", F.round(vector_to_array("probability")[1], 3))
    levels = score(known.filter(~learns)).groupBy("kind", "score").agg(F.sum("label").alias("real"), F.count("*").alias("n"))
    right, everything, least = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0), {}
    for level in levels.orderBy(F.desc("score")).collect():  # at most 1001 rounded scores of each kind
        kind = level["kind"]
        right[kind] += level["real"]
        everything[kind] += level["n"]
        if right[kind] >= PRECISION * everything[kind]:
            least[kind] = level["score"]
    passes = F.lit(False)
    for kind, threshold in least.items():
        passes |= (F.col("kind") == kind) & (F.col("score") >= threshold)
    return score(found.filter("not strict and label is null")).filter(passes).select(found.columns)


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``: kind, start, end (in characters, end exclusive) and ``strict``.

    They are sorted by kind as listed in `KINDS`, then by start. A look-alike
    that overlaps a strict span or an earlier look-alike is left out. A null
    text has none. Columns of ``docs`` other than ``text`` are kept; they may
    not be called ``rid``, ``found`` or ``spans``.
    """
    stored, found = candidates(spark, docs)
    added = accept_look_alikes(found)
    both = found.filter("strict").unionByName(added).select("rid", "kind", "start", "end", "strict")
    by_start = W.partitionBy("rid").orderBy("start", F.desc("strict"), "end", "kind")
    before = F.max("end").over(by_start.rowsBetween(W.unboundedPreceding, -1))
    after = F.min(F.when(F.col("strict"), F.col("start"))).over(by_start.rowsBetween(1, W.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    kept = both.withColumn("free", free).filter("strict or free")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = F.sort_array(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind", "strict")))
    per_doc = kept.groupBy("rid").agg(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))).alias("spans"))
    return stored.join(per_doc, "rid", "left").drop("rid").withColumn(
        "spans", F.coalesce("spans", F.array().cast(per_doc.schema["spans"].dataType)))
