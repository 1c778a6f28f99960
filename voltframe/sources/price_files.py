"""Raw price-file lines: routing, latest downloads, parsing, rejects and inventory.

Input is one row per downloaded line: ``file_name, line_no, line, fetched_at``.
Two feeds are recognised by file name:

* day-ahead ``marginalpdbc_{area}_{yyyymmdd}.1`` or ``.1.csv``: a banner line,
  then ``year;MM;DD;hour;price_pt;price_es;`` rows with dot decimals, then ``*``;
* intraday ``precios_pibcic_{area}_{yyyymmdd}.1.csv``: a banner, a blank line, a
  header naming the price columns, rows with decimal commas, then ``*``.

A file may be downloaded several times; only its latest download counts and
repeated listings of a download are one copy.

Plan shape: the area and date come from the file name, so the lines are hash
partitioned once on ``(area, file_date)``. Every per-file window and the final
per-hour aggregation group by keys that include those two columns, so the whole
parse runs after a single exchange, and no group is larger than one area-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.functions.scalar import decimal_comma, to_double, to_int

# File-name patterns of the two feeds; group 1 is the area, group 2 the date.
DA_FILE_PATTERN = r"^marginalpdbc_([^_]+)_([0-9]{8})\.1(\.csv)?$"
ID_FILE_PATTERN = r"^precios_pibcic_([^_]+)_([0-9]{8})\.1\.csv$"

# Header names of the intraday price columns that are kept, and the standard
# layout of the intraday header line.
ID_MAX_HEADER = "MaxES"
ID_MIN_HEADER = "MinES"
ID_AVG_HEADER = "MedioES"
ID_HEADER_FIRST_FIELD = "Año"
ID_STANDARD_LAYOUT = "Año;Mes;Día;Hora;MaxES;MaxPT;MaxMO;MinES;MinPT;MinMO;MedioES;MedioPT;MedioMO;"

# Fewest ';' fields a data line of each feed must have.
MIN_FIELDS = {"DA": 6, "ID": 13}

PRICE_COLUMNS = ["da_pt", "da_es", "id_max_es", "id_min_es", "id_avg_es"]

# Lines that one task sorts and parses; each takes about half a kilobyte of its memory.
LINES_PER_TASK = 250_000


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def route_files(lines: DataFrame) -> DataFrame:
    """Keep lines of recognised price files and add ``feed``, ``area`` and ``file_date``."""
    name = F.col("file_name")
    feed = F.when(name.rlike(DA_FILE_PATTERN), F.lit("DA")).when(name.rlike(ID_FILE_PATTERN), F.lit("ID"))
    # Both patterns end in the area and a stamp, so that one match for each line is enough.
    area = F.substring_index(F.substring_index(name, "_", -2), "_", 1)
    stamp = F.left(F.substring_index(name, "_", -1), F.lit(8))
    return (
        lines.withColumn("feed", feed)
        .where(F.col("feed").isNotNull())
        .withColumn("area", area)
        .withColumn("file_date", F.try_to_date(stamp, "yyyyMMdd"))
        .where(F.col("file_date").isNotNull())
    )


def download_lines(lines: DataFrame) -> DataFrame:
    """Lines of every download of each recognised file, each line once."""
    routed = route_files(lines.where("fetched_at IS NOT NULL")).repartition("area", "file_date")
    return routed.dropDuplicates(["area", "file_date", "file_name", "fetched_at", "line_no"])


def parse_tasks(lines: DataFrame) -> int | None:
    """Tasks to parse a stored table of lines in, so that the share of each does not grow with the table.

    None stands for as many as any other shuffle has, where that is enough.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    return tasks if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def latest_download_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines of the latest download of each recognised file, each line once.

    Hash partitions on ``(area, file_date)``; later steps group by supersets of
    those keys and reuse the partitioning. Copies go first: the order in which they are
    found also serves the windows over files and downloads, so lines are sorted once.
    ``tasks`` may come from ``parse_tasks``.
    """
    routed = route_files(lines).repartition(*([tasks] if tasks else []), "area", "file_date")
    keys = ["area", "file_date", "file_name", "fetched_at", "line_no"]
    # Grouped in this order of keys, which dropDuplicates would not keep.
    distinct = routed.groupBy(*keys).agg(*[F.first(c).alias(c) for c in routed.columns if c not in keys]).select(*routed.columns)
    per_file = Window.partitionBy("area", "file_date", "file_name")
    return (
        distinct.withColumn("latest_fetch", F.max("fetched_at").over(per_file))
        .where(F.col("fetched_at") == F.col("latest_fetch"))
        .drop("latest_fetch")
    )


def classify_lines(valid: DataFrame) -> DataFrame:
    """Tag each line as banner, blank, header, footer or data, and split its fields."""
    text = F.col("text")
    first = strip_ws(F.get("fields", F.lit(0)))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("banner"))
        .when(text == "", F.lit("blank"))
        .when(first == ID_HEADER_FIRST_FIELD, F.lit("header"))
        .when(text == "*", F.lit("footer"))
        .otherwise(F.lit("data"))
    )
    # Later columns name earlier ones, so that each text is trimmed and split once.
    trimmed = valid.withColumn("text", strip_ws(F.col("line")))
    return trimmed.withColumn("fields", F.split(text, ";", -1)).withColumn("kind", kind)


def _key_checks(df: DataFrame) -> DataFrame:
    f = F.col("fields")
    keys = ["_year", "_month", "_day", "hour"]
    y, m, d, h = (F.col(c) for c in keys)
    min_fields = F.when(F.col("feed") == "DA", F.lit(MIN_FIELDS["DA"])).otherwise(F.lit(MIN_FIELDS["ID"]))
    ok = (
        y.isNotNull()
        & m.isNotNull()
        & d.isNotNull()
        & h.isNotNull()
        & (y == F.year("file_date"))
        & (m == F.month("file_date"))
        & (d == F.dayofmonth("file_date"))
        & h.between(1, 25)
        & (F.size(f) >= min_fields)
    )
    read = df.withColumns({c: to_int(F.get(f, F.lit(i))) for i, c in enumerate(keys)})
    return read.withColumn("key_ok", F.coalesce(ok, F.lit(False))).drop(*keys[:3])


def _field_at(fields: Column, pos: Column) -> Column:
    """1-based field, NULL when the position is 0 (name not in the header) or past the end."""
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def revisions(lines: DataFrame) -> DataFrame:
    """Prices that differ between a download of a file and the one before it.

    A download's at most 25 hours are gathered into a map, so that each download meets
    the one before it in one window per file. Absent hours and prices count as NULL.
    """
    keyed = _key_checks(classify_lines(download_lines(lines)))
    download = ["area", "file_date", "file_name", "fetched_at"]
    good = parse_keyed(keyed).where("key_ok").groupBy(*download, "hour").agg(
        F.max_by(F.struct(*PRICE_COLUMNS), "line_no").alias("prices")
    )
    hours = good.groupBy(*download).agg(F.map_from_entries(F.collect_list(F.struct("hour", "prices"))).alias("now"))
    # Downloads without any good line take part, too.
    every = keyed.select(*download).distinct().join(hours, download, "left")
    order = Window.partitionBy("area", "file_date", "file_name").orderBy("fetched_at")
    both = every.withColumns({"before": F.lag("now").over(order), "previous_fetched_at": F.lag("fetched_at").over(order)})
    keys = lambda c: F.coalesce(F.map_keys(c), F.array().cast("array<int>"))
    both = both.where("previous_fetched_at IS NOT NULL").withColumn("hour", F.explode(F.array_union(keys("before"), keys("now"))))
    price = lambda c, name: F.element_at(c, F.col("hour"))[name]
    series = [
        F.struct(F.lit(c.upper()).alias("series"), price("before", c).alias("old_price"), price("now", c).alias("new_price"))
        for c in PRICE_COLUMNS
    ]
    stamp = lambda c: F.col(c).cast("timestamp_ntz").alias(c)
    return (
        both.select("*", F.inline(F.array(*series)))
        .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select(
            "file_name", stamp("fetched_at"), "area", F.col("file_date").alias("delivery_date"), F.col("hour").cast("int").alias("hour"),
            "series", stamp("previous_fetched_at"), "old_price", "new_price", (F.col("new_price") - F.col("old_price")).alias("change"),
        )
    )


def keyed_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every line of the valid downloads, classified, split and with its keys checked."""
    return _key_checks(classify_lines(latest_download_lines(lines, tasks)))


def parse_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Data lines of valid downloads with their keys checked and prices parsed.

    Columns: the input columns plus ``feed, area, file_date, kind, hour, key_ok``
    and the five price columns (NULL where not given by that feed).
    """
    return parse_keyed(keyed_lines(lines, tasks))


def parse_keyed(classified: DataFrame) -> DataFrame:
    """``parse_lines`` from the output of ``keyed_lines``."""
    per_file = Window.partitionBy("area", "file_date", "file_name", "fetched_at")
    header = F.first(
        F.when(F.col("kind") == "header", F.transform(F.col("fields"), lambda x: strip_ws(x))),
        ignorenulls=True,
    ).over(per_file)
    with_header = classified.withColumn("header_fields", header)
    hf = F.col("header_fields")
    pos = {
        name: F.coalesce(F.array_position(hf, name), F.lit(0))
        for name in (ID_MAX_HEADER, ID_MIN_HEADER, ID_AVG_HEADER)
    }
    is_da = F.col("feed") == "DA"
    is_id = F.col("feed") == "ID"
    f = F.col("fields")
    return (
        with_header.where(F.col("kind") == "data")
        .withColumn("da_pt", F.when(is_da, to_double(F.get(f, 4))))
        .withColumn("da_es", F.when(is_da, to_double(F.get(f, 5))))
        .withColumn("id_max_es", F.when(is_id, decimal_comma(_field_at(f, pos[ID_MAX_HEADER]))))
        .withColumn("id_min_es", F.when(is_id, decimal_comma(_field_at(f, pos[ID_MIN_HEADER]))))
        .withColumn("id_avg_es", F.when(is_id, decimal_comma(_field_at(f, pos[ID_AVG_HEADER]))))
    )


def hourly_prices(parsed: DataFrame) -> DataFrame:
    """One row per area, delivery_date and hour found in either feed.

    Within a feed the latest download and then the later line win; a feed with
    no row for that hour leaves its columns NULL. The grouping keys include
    ``(area, file_date)``, so the aggregate reuses the parse partitioning.
    """
    good = parsed.where("key_ok")
    order = F.struct("fetched_at", "line_no")
    da_order = F.when(F.col("feed") == "DA", order)
    id_order = F.when(F.col("feed") == "ID", order)
    return (
        good.groupBy("area", "file_date", "hour")
        .agg(
            F.max_by("da_pt", da_order).alias("da_pt"),
            F.max_by("da_es", da_order).alias("da_es"),
            F.max_by("id_max_es", id_order).alias("id_max_es"),
            F.max_by("id_min_es", id_order).alias("id_min_es"),
            F.max_by("id_avg_es", id_order).alias("id_avg_es"),
        )
        .select(
            "area",
            F.col("file_date").alias("delivery_date"),
            F.col("hour").cast("int").alias("hour"),
            *PRICE_COLUMNS,
        )
    )


def without_texts(parsed: DataFrame) -> DataFrame:
    """What ``hourly_prices`` and ``rejected_lines`` read of parsed lines, with the text of rejected ones only."""
    texts = [F.when(~F.col("key_ok"), F.col(c)).alias(c) for c in ("file_name", "line")]
    return parsed.select("area", "file_date", "hour", "feed", "fetched_at", "line_no", "key_ok", *PRICE_COLUMNS, *texts)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Data lines of valid downloads whose keys cannot be read; ``line`` is the original text."""
    return parsed.where(~F.col("key_ok")).select(
        "file_name", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "line_no", "line"
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Per valid download: data lines read and rejected, and whether the closing '*' is present."""
    return file_stats_keyed(keyed_lines(lines))


def file_stats_keyed(classified: DataFrame) -> DataFrame:
    """``file_stats`` from the output of ``keyed_lines``."""
    return classified.groupBy("area", "file_date", "file_name", "feed", "fetched_at").agg(
        F.count_if(F.col("kind") == "data").alias("n_data_lines"),
        F.count_if((F.col("kind") == "data") & ~F.col("key_ok")).alias("n_rejected"),
        F.bool_or(F.col("kind") == "footer").alias("has_footer"),
    )


def inventory(lines: DataFrame) -> DataFrame:
    """Every download of every recognised price file with size, completeness and validity."""
    routed = route_files(lines)
    per_download = routed.groupBy("file_name", "fetched_at", "feed", "area", "file_date").agg(
        F.count_distinct("line_no").alias("n_lines"),
        F.count_if(F.col("line_no") == 1).alias("n_copies"),
        F.bool_or(strip_ws(F.col("line")) == "*").alias("has_footer"),
    )
    per_file = Window.partitionBy("file_name")
    return per_download.select(
        "file_name",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "feed",
        "area",
        F.col("file_date").alias("delivery_date"),
        "n_lines",
        "n_copies",
        "has_footer",
        (F.col("fetched_at") == F.max("fetched_at").over(per_file)).alias("is_latest"),
    )


def header_layouts(lines: DataFrame) -> DataFrame:
    """Intraday files per header layout (NULL layout for files without a header)."""
    classified = classify_lines(latest_download_lines(lines, parse_tasks(lines))).where(F.col("feed") == "ID")
    layout = F.array_join(F.transform(F.col("fields"), lambda x: strip_ws(x)), ";")
    per_file = classified.groupBy("area", "file_date", "file_name").agg(
        F.min(F.when(F.col("kind") == "header", layout)).alias("layout")
    )
    return per_file.groupBy("layout").agg(F.count("*").alias("n_files")).select(
        "layout", "n_files", F.coalesce(F.col("layout") == ID_STANDARD_LAYOUT, F.lit(False)).alias("is_standard")
    )


def day_ahead_hour_counts(keyed: DataFrame) -> DataFrame:
    """Distinct accepted hours per area and day of the latest day-ahead downloads; 0 for a file without any."""
    accepted = F.when(F.col("key_ok") & (F.col("kind") == "data"), F.col("hour"))
    return (
        keyed.where(F.col("feed") == "DA")
        .groupBy("area", "file_date")
        .agg(F.count_distinct(accepted).alias("n_hours"))
        .select("area", F.col("file_date").alias("delivery_date"), "n_hours")
    )
