"""JSON feeds whose records may be malformed.

What is intact is loaded; malformed text is kept for repair. Files are read as
lines, in a batch or as a stream, so both treat a record alike. A feed delivers
either one object per line, where a malformed line is set aside alone, or one
array of objects per file, where a malformed file is set aside as a whole.

An array may be as large as it likes: a line break never stands inside a JSON
string, so counting brackets line by line shows where records end. Tasks read
different parts of a file, and only the counts per part are put in order.

Results have one row for each record or piece of malformed text:

* ``file_path`` and ``place``, which orders the text of a file;
* ``intact``, whether this is a record;
* ``record``, with the declared fields, or else ``malformed``, the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.session import work_dir
from contrail.sources import write_table

_CORRUPT = "malformed_record"
_STRINGS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def feed_lines(spark: SparkSession, path: str, stream: bool = False, glob: str | None = None) -> DataFrame:
    """(value, file_path, part): the lines of all files under ``path``, blank ones left out.

    ``part`` is where in its file the stretch begins that was read with the line.
    """
    reader = (spark.readStream if stream else spark.read).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path).select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part"))
    return lines.where(F.trim("value") != "")


def _elements(text: Column) -> Column:
    """The elements of a JSON array without its brackets, as text; NULL if it is malformed."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")


def _n_elements(text: Column) -> Column:
    """How many :func:`_elements` there are. They are only made where plain counting fails, as it does at single quotes."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.size(_elements(text)))


def _parsed(text: Column, schema: str) -> Column:
    return F.from_json(text, f"{schema}, {_CORRUPT} STRING", {"columnNameOfCorruptRecord": _CORRUPT})


def _is_record(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse a feed with one object per line.

    More than one value on a line, or text after it, makes the line malformed.
    """
    parsed = lines.withColumn("parsed", _parsed(F.col("value"), schema))
    intact = F.coalesce(F.when(_is_record(F.col("parsed")), _n_elements(F.col("value")) == 1), F.lit(False))
    return parsed.withColumn("intact", intact).select(
        "file_path", F.monotonically_increasing_id().alias("place"), "intact",
        F.when(F.col("intact"), F.col("parsed").dropFields(_CORRUPT)).alias("record"), F.when(~F.col("intact"), F.col("value")).alias("malformed"))


def _with_running_sum(lines: DataFrame, value: Column, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the file up to and including each line.

    Lines are put in order within the part they were read with, and parts by one row each.
    """
    parts = lines.groupBy("file_path", "part").agg(F.sum(value).alias("all"))
    before = Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_path", "part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file_path", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    return lines.join(parts, ["file_path", "part"]).withColumn(into, F.col("before") + F.sum(value).over(inside)).drop("before")


def _chunks(lines: DataFrame) -> DataFrame:
    """(file_path, place, text, depth): each file cut where a line ends between two records."""
    bare = F.regexp_replace("value", _STRINGS, "")
    opened = F.length(F.translate(bare, "]}", "")) - F.length(F.translate(bare, "[]{}", ""))
    closed = F.length(F.translate(bare, "[{", "")) - F.length(F.translate(bare, "[]{}", ""))
    lines = lines.select("*", F.monotonically_increasing_id().alias("line"), (opened - closed).alias("step"))
    lines = _with_running_sum(lines, F.col("step"), "depth")
    ends = F.when(F.col("depth") <= 1, 1).otherwise(0)
    lines = _with_running_sum(lines, ends, "ended").withColumn("place", F.col("ended") - ends)
    rows = F.sort_array(F.collect_list(F.struct("part", "line", "value", "depth")))
    return lines.groupBy("file_path", "place").agg(rows.alias("rows")).select(
        "file_path", "place", F.array_join("rows.value", "\n").alias("text"), F.element_at("rows", -1)["depth"].alias("depth"))


def parse_arrays(lines: DataFrame, schema: str) -> DataFrame:
    """Parse a feed with one array of objects per file.

    The cut files are written to the work folder once, since whether a file is
    intact shows only when all of it was seen.
    """
    text = F.trim("text")
    first = (F.col("place") == 0) & text.startswith("[")
    chunks = _chunks(lines).withColumn("first", first).withColumn("last", (F.col("depth") == 0) & text.endswith("]"))
    body = F.trim(F.regexp_replace(F.when(F.col("first"), F.substring(text, 2, 1 << 30)).otherwise(text), r"^\s+|\s+$", ""))
    body = F.trim(F.when(F.col("last"), F.regexp_replace(body, r"\s*\]$", "")).otherwise(body))
    chunks = chunks.withColumn("body", body)
    commas = F.col("body").startswith(",").cast("int") + (F.col("body").endswith(",") & (F.col("body") != ",")).cast("int")
    chunks = chunks.withColumn("commas", commas).withColumn("body", F.regexp_replace("body", r"^,\s*|\s*,$", ""))
    chunks = chunks.withColumn("records", F.transform(_elements(F.col("body")), lambda record: _parsed(record, schema)))
    path = work_dir(lines.sparkSession, "json_arrays")
    chunks.write.parquet(path)
    chunks = lines.sparkSession.read.parquet(path)

    filled = F.col("body") != ""
    sound = F.coalesce(F.forall("records", _is_record), F.lit(False)) & (~filled | (F.size("records") > 0))
    files = chunks.groupBy("file_path").agg(
        (F.bool_and(sound) & (F.count_if("first") == 1) & (F.count_if("last") == 1)
         & (F.sum("commas") == F.greatest(F.count_if(filled) - 1, F.lit(0)))).alias("intact"))
    chunks = chunks.join(files, "file_path")
    record = F.explode("records").alias("parsed")
    intact = chunks.where("intact").select("file_path", "place", "intact", record).withColumn("record", F.col("parsed").dropFields(_CORRUPT))
    return intact.drop("parsed").withColumn("malformed", F.lit(None).cast("string")).unionByName(
        chunks.where("NOT intact").select("file_path", "place", "intact", F.lit(None).cast(StructType.fromDDL(schema)).alias("record"),
                                          F.col("text").alias("malformed")))


def parse_feed(lines: DataFrame, schema: str, arrays: bool = False) -> DataFrame:
    return (parse_arrays if arrays else parse_lines)(lines, schema)


def load_feed(spark: SparkSession, path: str, schema: str, target: str, arrays: bool = False, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load all files under ``path`` into ``target``, replacing what it held.

    Returns the stored records, with the declared columns and ``file_path``, and
    the stored malformed text. Both are parts of one table, written in one pass.
    """
    parsed = parse_feed(feed_lines(spark, path, glob=glob), schema, arrays)
    return split(spark.read.schema(parsed.schema).parquet(write_table(parsed, target, ("intact",))))


def split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of a parsed feed, and its malformed text."""
    return (parsed.where("intact").select("record.*", "file_path"), parsed.where("NOT intact").select("file_path", "place", "malformed"))
