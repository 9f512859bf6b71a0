"""Visitor arrivals: code tables from the label description file, a snowflake
of one fact and seven dimensions, integrity checks and reporting queries.

The label description file arrives as one row per line (``line_no``,
``value``).  A section starts at the first occurrence of its marker and runs
to the next ``;`` after it; each indented ``code = label`` line inside it is a
code-table row.  Section bounds are found with two small aggregations (one row
per section) and broadcast back, so the file is never gathered into one
string, one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import strip_quotes, whole_number_text
from starforge.operators.quality import (
    ForeignKey,
    check_foreign_keys,
    check_has_rows,
    raise_on_failure,
    union_reports,
)
from starforge.sources.readers import ingest_sas
from starforge.sources.sinks import write_partitioned

# Section names and the markers that open them in the label description file.
SECTION_MARKERS = [
    ("country", "I94CIT & I94RES"),
    ("port", "I94PORT"),
    ("mode", "I94MODE"),
    ("state", "I94ADDR"),
    ("visa", "I94VISA"),
]

# Placeholder labels rewritten to INVALID.
COUNTRY_PLACEHOLDERS = r"^No Country.*|INVALID.*|Collapsed.*"
PORT_PLACEHOLDERS = r"^No PORT Code.*|Collapsed.*"

ARRIVAL_SCHEMA = T.StructType([
    T.StructField(name, T.DoubleType() if kind == "d" else T.StringType())
    for name, kind in [
        ("cicid", "d"), ("i94yr", "d"), ("i94mon", "d"), ("i94cit", "d"), ("i94res", "d"),
        ("i94port", "s"), ("arrdate", "d"), ("i94mode", "d"), ("i94addr", "s"), ("depdate", "d"),
        ("i94bir", "d"), ("i94visa", "d"), ("count", "d"), ("dtadfile", "s"), ("visapost", "s"),
        ("entdepa", "s"), ("entdepd", "s"), ("matflag", "s"), ("biryear", "d"), ("dtaddto", "s"),
        ("gender", "s"), ("airline", "s"), ("admnum", "d"), ("fltno", "s"), ("visatype", "s"),
    ]
])

FACT_COLUMNS = ["year_of_entry", "month_of_entry", "country_of_origin_code", "country_of_residence_code",
                "us_address_state_code", "port_of_entry_code", "travel_mode_code", "visa_mode_code"]


def code_tables(lines: DataFrame) -> DataFrame:
    """``(section, code, label)`` rows of every section of the label file."""
    located = lines.select("line_no", "value", F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(m).alias("marker")) for s, m in SECTION_MARKERS
    ])).alias("m")).select("line_no", "value", "m.section", "m.marker")
    hits = located.withColumn("_at", F.instr(F.col("value"), F.col("marker"))).where(F.col("_at") > 0)
    starts = hits.groupBy("section").agg(F.min(F.struct("line_no", "_at")).alias("_s")).select(
        "section", F.col("_s.line_no").alias("start_line"), F.col("_s._at").alias("start_at"))
    spans = located.join(F.broadcast(starts), "section").where(F.col("line_no") >= F.col("start_line"))
    semi = F.when(F.col("line_no") == F.col("start_line"),
                  F.expr("locate(';', value, start_at + length(marker))"))
    semi = semi.otherwise(F.instr(F.col("value"), ";"))
    spans = spans.withColumn("_semi", semi)
    ends = (spans.where(F.col("_semi") > 0).groupBy("section")
            .agg(F.min(F.struct("line_no", "_semi")).alias("_e"))
            .select("section", F.col("_e.line_no").alias("end_line"), F.col("_e._semi").alias("end_at")))
    body = spans.join(F.broadcast(ends), "section", "left").where(
        F.col("end_line").isNull() | (F.col("line_no") <= F.col("end_line")))
    begin = F.when(F.col("line_no") == F.col("start_line"), F.col("start_at")).otherwise(F.lit(1))
    stop = F.when(F.col("line_no") == F.col("end_line"), F.col("end_at")).otherwise(
        F.length("value") + 1)
    piece = F.expr("substring(value, _begin, _stop - _begin)")
    body = body.withColumn("_begin", begin).withColumn("_stop", stop).withColumn("piece", piece)
    rows = body.where(F.col("piece").rlike(r"^\s") & F.col("piece").contains("="))
    parts = F.split(F.col("piece"), "=", -1)
    return rows.select(
        "section",
        strip_quotes(F.get(parts, 0)).alias("code"),
        strip_quotes(F.get(parts, 1)).alias("label"),
    )


def stored_code_tables(lines: DataFrame, path: str) -> DataFrame:
    """The code tables written once and read back, so that the jobs that join
    them do not parse the label file for each join."""
    code_tables(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def section(codes: DataFrame, name: str) -> DataFrame:
    return codes.where(F.col("section") == name).select("code", "label")


def dim_countries(codes: DataFrame) -> DataFrame:
    """Country codes with placeholder names rewritten to INVALID."""
    return section(codes, "country").select(
        F.col("code").alias("country_code"),
        F.regexp_replace("label", COUNTRY_PLACEHOLDERS, "INVALID").alias("country_name"),
    ).distinct()


def _comma_field(col: Column, index: int) -> Column:
    field = F.get(F.split(col, ",", -1), index - 1)
    return F.when(col.contains(","), F.regexp_replace(field, r"^\s+|\s+$", ""))


def dim_ports(codes: DataFrame) -> DataFrame:
    """Port codes with city and state split from the label (first and second
    comma field), then placeholder names rewritten to INVALID."""
    ports = section(codes, "port")
    return ports.select(
        F.col("code").alias("port_code"),
        F.regexp_replace("label", PORT_PLACEHOLDERS, "INVALID").alias("port_name"),
        _comma_field(F.col("label"), 1).alias("city_name"),
        _comma_field(F.col("label"), 2).alias("state_code"),
    ).distinct()


def clean_arrivals(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """The ten modelled columns, codes as whole-number text, duplicates removed."""
    rows = raw.select(
        F.col("i94yr").try_cast("int").alias("year_of_entry"),
        F.col("i94mon").try_cast("int").alias("month_of_entry"),
        whole_number_text("i94cit").alias("country_of_origin_code"),
        whole_number_text("i94res").alias("country_of_residence_code"),
        F.col("i94addr").alias("us_address_state_code"),
        F.col("i94port").alias("port_of_entry_code"),
        whole_number_text("i94mode").alias("travel_mode_code"),
        whole_number_text("i94visa").alias("visa_mode_code"),
        F.col("airline"),
        F.col("visatype").alias("visa_type"),
    )
    return rows.distinct() if dedupe else rows


def dim_demographics(raw: DataFrame) -> DataFrame:
    return raw.select("city", "state_code", "total_population", "foreign_born").distinct()


def dim_airports(raw: DataFrame) -> DataFrame:
    """Domestic airports with an IATA or local code and the state of their region."""
    region = F.col("iso_region")
    state = F.when(region.contains("-"), F.get(F.split(region, "-", -1), 1))
    rows = raw.where(F.col("iso_country") == "US").select(
        F.col("ident").alias("id"),
        F.col("name").alias("airport_name"),
        F.coalesce("iata_code", "local_code").alias("airport_code"),
        state.alias("state_code"),
    )
    return rows.where(F.col("airport_code").isNotNull()).distinct()


def code_dimensions(codes: DataFrame) -> dict[str, DataFrame]:
    """The five code dimensions of the snowflake."""
    return {
        "dim_countries": dim_countries(codes),
        "dim_ports": dim_ports(codes),
        "dim_states": section(codes, "state"),
        "dim_modes": section(codes, "mode"),
        "dim_visas": section(codes, "visa"),
    }


def fact_arrivals(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Cleaned arrivals whose six codes all resolve (inner joins, exact text).

    Code tables read from storage have a known size, so Spark broadcasts the
    small ones and the fact is not shuffled for them (see :func:`stored_code_tables`).
    """
    countries = dims["dim_countries"].select("country_code")
    joins = [
        ("country_of_origin_code", countries, "country_code"),
        ("country_of_residence_code", countries, "country_code"),
        ("us_address_state_code", dims["dim_states"].select("code"), "code"),
        ("port_of_entry_code", dims["dim_ports"].select("port_code"), "port_code"),
        ("travel_mode_code", dims["dim_modes"].select("code"), "code"),
        ("visa_mode_code", dims["dim_visas"].select("code"), "code"),
    ]
    out = clean
    for i, (col, dim, key) in enumerate(joins):
        d = dim.select(F.col(key).alias(f"_k{i}"))
        out = out.join(d, out[col] == d[f"_k{i}"]).drop(f"_k{i}")
    return out.select(*FACT_COLUMNS)


def visitors_by_country(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per country of residence name; the fact is counted per code
    first, so the join handles one row per code."""
    per_code = fact.groupBy(F.col("country_of_residence_code").alias("country_code")).agg(
        F.count(F.lit(1)).alias("_n"))
    joined = per_code.join(countries, "country_code")
    return (joined.groupBy("country_name").agg(F.sum("_n").cast("bigint").alias("visitors"))
            .orderBy(F.col("visitors").desc()))


def students_by_state(fact: DataFrame, visas: DataFrame) -> DataFrame:
    student = visas.where(F.col("label") == "Student").select(F.col("code").alias("_visa"))
    joined = fact.join(student, fact["visa_mode_code"] == F.col("_visa"))
    return (joined.groupBy("us_address_state_code").agg(F.count(F.lit(1)).alias("students"))
            .orderBy(F.col("students").desc()))


def students_vs_foreign_born(fact: DataFrame, visas: DataFrame, demographics: DataFrame) -> DataFrame:
    """Student arrivals per state beside the state's foreign-born total."""
    students = students_by_state(fact, visas)
    born = demographics.groupBy("state_code").agg(
        F.sum("foreign_born").cast("bigint").alias("number_of_foreign_born"))
    joined = students.join(born, students["us_address_state_code"] == born["state_code"], "left")
    return joined.select("us_address_state_code", F.col("students").alias("number_of_visitors"),
                         "state_code", "number_of_foreign_born")


def busiest_airports(fact: DataFrame, modes: DataFrame, airports: DataFrame) -> DataFrame:
    """Air arrivals per airport name, port code matched to airport code."""
    air = modes.where(F.col("label") == "Air").select(F.col("code").alias("_mode"))
    by_air = fact.join(air, fact["travel_mode_code"] == F.col("_mode"))
    per_port = by_air.groupBy("port_of_entry_code").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_port.join(airports, per_port["port_of_entry_code"] == airports["airport_code"])
    return (joined.groupBy("airport_name").agg(F.sum("_n").cast("bigint").alias("visitors"))
            .orderBy(F.col("visitors").desc()))


SNOWFLAKE_TABLES = ["fact_arrivals", "dim_countries", "dim_ports", "dim_modes", "dim_states",
                    "dim_visas", "dim_airports", "dim_demographics"]


def arrivals_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table has rows and every fact code resolves; all failures reported."""
    fact = tables["fact_arrivals"]
    return union_reports([
        check_has_rows({name: tables[name] for name in SNOWFLAKE_TABLES}),
        check_foreign_keys(fact, "fact_arrivals", [
            ForeignKey("country_of_origin_code", tables["dim_countries"], "country_code"),
            ForeignKey("country_of_residence_code", tables["dim_countries"], "country_code"),
            ForeignKey("port_of_entry_code", tables["dim_ports"], "port_code"),
            ForeignKey("travel_mode_code", tables["dim_modes"], "code"),
            ForeignKey("us_address_state_code", tables["dim_states"], "code"),
            ForeignKey("visa_mode_code", tables["dim_visas"], "code"),
        ]),
    ])


def read_arrival_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Arrival records with the declared schema, from Parquet or SAS files."""
    if fmt == "sas":
        return ingest_sas(spark, path, ARRIVAL_SCHEMA)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(path)


def write_snowflake(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        if name == "fact_arrivals":
            write_partitioned(df, f"{out}/{name}", ["us_address_state_code"])
        else:
            df.write.mode("overwrite").parquet(f"{out}/{name}")
    # With the schema of what was written, empty tables and numeric codes read back as they were.
    written = {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in tables.items()}
    written["fact_arrivals"] = written["fact_arrivals"].select(*FACT_COLUMNS)
    return written


def build_snowflake(raw: DataFrame, lines: DataFrame, demographics: DataFrame, airports: DataFrame,
                    out: str) -> dict[str, DataFrame]:
    """Extract, clean and write the eight tables; return them as read back, unchecked."""
    dims = code_dimensions(stored_code_tables(lines, f"{out}/code_tables"))
    fact = fact_arrivals(clean_arrivals(raw), dims)
    return write_snowflake({"fact_arrivals": fact, **dims, "dim_airports": dim_airports(airports),
                            "dim_demographics": dim_demographics(demographics)}, out)


def arrivals_etl(raw: DataFrame, lines: DataFrame, demographics: DataFrame, airports: DataFrame,
                 out: str) -> dict[str, DataFrame]:
    """Build the eight tables and check them, raising with every failure."""
    written = build_snowflake(raw, lines, demographics, airports, out)
    raise_on_failure(arrivals_integrity_check(written))
    return written


def arrivals_by_port_month(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals per port name, year and month: the fact is counted per port
    code first, so the join handles one row per code and month."""
    per_code = fact.groupBy("port_of_entry_code", "year_of_entry", "month_of_entry").agg(
        F.count(F.lit(1)).alias("_n"))
    names = ports.select(F.col("port_code").alias("port_of_entry_code"), "port_name")
    joined = per_code.join(names, "port_of_entry_code")
    return joined.groupBy("port_name", "year_of_entry", "month_of_entry").agg(
        F.sum("_n").cast("bigint").alias("arrivals"))


def visitors_present(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Visitors in each state on each day, from their arrival to their departure.

    A stay adds one visitor on its first day and takes one away after its last. These
    changes are summed by state and day; the number present is their running sum, the
    same on all days up to the next change. So long stays cost no more than short ones.
    Stays without a departure, or with one before the arrival, are left out. States
    that the label file does not list count as ``99``, its code for all others.
    """
    states = section(code_tables(lines), "state").select(F.col("code").alias("state")).distinct().withColumn("known", F.lit(True))

    def day(column: str) -> Column:
        return F.when(~F.isnan(column), F.date_add(F.lit("1960-01-01").cast("date"), F.col(column).cast("int")))

    stays = (raw.dropDuplicates(["cicid"]).select("i94addr", day("arrdate").alias("first"), day("depdate").alias("last"))
             .where("last >= first"))
    changes = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")),
                                F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("n")))).alias("c")
    by_code = stays.select("i94addr", changes).groupBy("i94addr", "c.day").agg(F.sum("c.n").alias("n"))
    by_state = (by_code.join(F.broadcast(states), F.col("i94addr") == F.col("state"), "left")
                .groupBy("day", F.when(F.col("known"), F.col("state")).otherwise("99").alias("state_code"))
                .agg(F.sum("n").alias("n")))
    in_order = Window.partitionBy("state_code").orderBy("day")
    levels = by_state.select("state_code", "day", F.lead("day").over(in_order).alias("next"),
                             F.sum("n").over(in_order).alias("visitors")).where("visitors > 0")
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    return levels.select(days, "state_code", "visitors").select("day", "state_code", "visitors")
