"""Custody warehouse: raw feed -> validated current rows -> star schema -> reports.

The feed ``custody_raw`` holds one row per participant in an incident. Rows can be
resent (identical copies) and corrected later (same custody id, later ``loaded_at``);
the latest load of a custody id is its current version. A current row is valid when
its age group, type and status are keys of the three weight files (exact text) and
its date key exists. Crime gravity is age weight x type weight x status weight.

The star has a fact ``custody`` and dimensions participant, gun, geography (each
coordinate pair with its nearest listed city) and date. Reports read the star.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.operators.joins import checked_broadcast, keyed_merge, lookup_join, nearest_join
from factmine.operators.olap import (conditional_share, cube_aggregate, dense_axes, hierarchy_rollup,
                                     parent_total, period_change, share_of_parent)
from factmine.operators.ordering import position_column
from factmine.operators.star import Star, build_dimension, check_star_keys, fact_with_keys, latest_version
from factmine.session import ensure_checkpoint_dir, scratch_path
from factmine.sources.files import json_object, parse_json_objects, write_csv_tables, read_csv_tables
from factmine.sources.tables import load_table, table_path

# Which weight file maps which category column.
WEIGHT_FILES = {
    "participant_age_group": "age_weights",
    "participant_type": "type_weights",
    "participant_status": "status_weights",
}
# Validation checks in the order they are reported.
CHECK_ORDER = [("age", "participant_age_group"), ("type", "participant_type"), ("status", "participant_status")]
PARTICIPANT_COLS = ["participant_age_group", "participant_gender", "participant_status", "participant_type"]
GUN_COLS = ["gun_stolen", "gun_type"]
GEO_COLS = ["latitude", "longitude"]
STOLEN = "Stolen"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# ---------------------------------------------------------------- inputs

def parse_weights(raw: DataFrame) -> DataFrame:
    """(dict_name, category, weight) from the weight files; key text kept exactly."""
    return parse_json_objects(raw, "dict_name", "json_text", "bigint").withColumnsRenamed(
        {"key": "category", "value": "weight"})


def parse_places(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed city list and the rows set aside because a coordinate is not a number."""
    lat, lng = F.trim(F.col("lat")), F.trim(F.col("lng"))
    ok = F.coalesce(F.regexp_like(lat, F.lit(NUMBER)) & F.regexp_like(lng, F.lit(NUMBER)), F.lit(False))
    good = raw.where(ok).select(
        F.col("place_id").cast("long"), F.trim("city").alias("city"), F.trim("state_name").alias("state_name"),
        lat.cast("double").alias("lat"), lng.cast("double").alias("lng"), F.col("population").cast("long"))
    return good, raw.where(~ok)


def date_dimension(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(date_id, day, month, year) from 'YYYY-MM-DD HH:MM:SS' text, time dropped; plus rejects."""
    day = F.try_to_date(F.split(F.col("date_text"), " ").getItem(0), "yyyy-MM-dd")
    staged = raw.withColumn("_d", day)
    good = staged.where(F.col("_d").isNotNull()).select(
        F.col("date_pk").cast("long").alias("date_id"), F.dayofmonth("_d").alias("day"),
        F.month("_d").alias("month"), F.year("_d").alias("year"))
    return good, staged.where(F.col("_d").isNull()).drop("_d")


def current_custody(raw: DataFrame) -> DataFrame:
    """Latest load of every custody id; resent copies collapse."""
    return latest_version(raw, "custody_id", "loaded_at")


# Weight files with up to this many categories in all are applied as map literals.
WEIGHT_MAP_ROWS = 10_000


def checked_custody(current: DataFrame, weights: DataFrame, date_keys: DataFrame) -> DataFrame:
    """Current rows with their three weights, ``crime_gravity`` and the first failed check.

    Weight files are configuration-sized: after a size check their categories become map
    literals looked up with ``try_element_at``, so the rows need no join for them. Larger
    files are joined as broadcast lookups.
    """
    out = current
    rows = weights.limit(WEIGHT_MAP_ROWS + 1).collect()
    small = len(rows) <= WEIGHT_MAP_ROWS
    for short, col in CHECK_ORDER:
        if small:
            pairs = [(r.category, r.weight) for r in rows
                     if r.dict_name == WEIGHT_FILES[col] and r.category is not None]
            lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv]) if pairs else None
            value = F.try_element_at(lookup, F.col(col)) if lookup is not None else F.lit(None)
            out = out.withColumn(f"_{short}_w", value.cast("bigint"))
            continue
        table = weights.where(F.col("dict_name") == WEIGHT_FILES[col]).select(
            F.col("category"), F.col("weight").alias(f"_{short}_w"))
        out = lookup_join(out, table, [(col, "category")], [f"_{short}_w"])
    keys = date_keys.select(F.col("date_pk").alias("_dk")).distinct()
    out = out.join(F.broadcast(keys), out["date_fk"] == F.col("_dk"), "left")
    reason = (F.when(F.col("_age_w").isNull(), "age").when(F.col("_type_w").isNull(), "type")
              .when(F.col("_status_w").isNull(), "status").when(F.col("_dk").isNull(), "date"))
    return (out.withColumn("reason", reason)
            .withColumn("crime_gravity", (F.col("_age_w") * F.col("_type_w") * F.col("_status_w")).cast("long"))
            .drop("_age_w", "_type_w", "_status_w", "_dk"))


# Columns that decide a custody row's version and validity.
CHECK_COLS = ["custody_id", "loaded_at", "participant_age_group", "participant_type", "participant_status", "date_fk"]
# Columns the star and its reports need; the free-text narrative is not among them.
STAR_COLS = CHECK_COLS + ["participant_gender", "gun_stolen", "gun_type", "latitude", "longitude", "incident_id"]


def valid_custody(spark: SparkSession, sf_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid current custody rows with ``crime_gravity``: all raw columns but source_file, or
    only ``columns`` (plus those validation needs).

    Choosing the columns before the latest-version aggregate keeps the scan from reading
    columns, such as the long narrative text, that the caller never uses.
    """
    raw = load_table(spark, sf_dir, "custody_raw")
    if columns is not None:
        raw = raw.select(*dict.fromkeys(CHECK_COLS + list(columns)))
    weights = parse_weights(load_table(spark, sf_dir, "gravity_weights"))
    dates = load_table(spark, sf_dir, "date_rows")
    checked = checked_custody(current_custody(raw), weights, dates)
    return checked.where(F.col("reason").isNull()).drop("reason", "source_file")


# ---------------------------------------------------------------- star

def geography_dimension(valid: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct coordinate pairs (null pair included) keyed by first appearance, with nearest city."""
    ensure_checkpoint_dir(valid.sparkSession)
    dim = build_dimension(valid, GEO_COLS, "geo_id", "custody_id").checkpoint()  # read again for rows without a place
    city = ["city", "state_name"]
    unplaced = dim if places.isEmpty() else dim.where(F.col("latitude").isNull() | F.col("longitude").isNull())
    near = nearest_join(dim, places, ("latitude", "longitude"), ("lat", "lng"), "place_id", city, keep=["geo_id"])
    return near.select("geo_id", *GEO_COLS, *city).unionByName(
        unplaced.select("geo_id", *GEO_COLS, *[F.lit(None).cast("string").alias(c) for c in city]))


def build_star(spark: SparkSession, sf_dir: str) -> Star:
    """Fact and dimensions, built lazily over a persisted table of valid current rows."""
    valid = valid_custody(spark, sf_dir, STAR_COLS).persist()
    places, _ = parse_places(load_table(spark, sf_dir, "city_places"))
    participant = build_dimension(valid, PARTICIPANT_COLS, "participant_id", "custody_id").persist()
    gun = build_dimension(valid, GUN_COLS, "gun_id", "custody_id").persist()
    geography = geography_dimension(valid, places).persist()
    date, _ = date_dimension(load_table(spark, sf_dir, "date_rows"))
    fact = fact_with_keys(valid, [(checked_broadcast(participant), PARTICIPANT_COLS, "participant_id"),
                                  (checked_broadcast(gun), GUN_COLS, "gun_id"),
                                  (checked_broadcast(geography), GEO_COLS, "geo_id")])
    fact = fact.select("custody_id", "participant_id", "gun_id", "geo_id", F.col("date_fk").alias("date_id"),
                       "incident_id", "crime_gravity")
    return Star(fact=fact, fact_key="custody_id",
                dims={"participant": (participant, "participant_id"), "gun": (gun, "gun_id"),
                      "geography": (geography, "geo_id"), "date": (date, "date_id")},
                foreign_keys={"participant": "participant_id", "gun": "gun_id", "geography": "geo_id",
                              "date": "date_id"}, held=[valid])


def write_star(star: Star, path: str) -> None:
    """Write the dimensions, then the fact partitioned by year; a fact row without a key or a date stops the job."""
    date = star.dims["date"][0]
    for name, (dim, _) in star.dims.items():
        dim.write.mode("overwrite").parquet(os.path.join(path, name))
    fact = star.fact.join(F.broadcast(date.select(F.col("date_id"), "year")), "date_id", "left")  # one row a day
    missing = F.col("year").isNull()
    for fk in star.foreign_keys.values():
        missing = missing | F.col(fk).isNull()
    orphan = F.raise_error(F.concat(F.lit("fact row without a dimension row: "), F.col(star.fact_key))).cast("int")
    fact = fact.withColumn("year", F.when(missing, orphan).otherwise(F.col("year")))
    # Rebalancing splits a large year over as many tasks as it needs.
    (fact.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(os.path.join(path, "custody")))


def read_star(spark: SparkSession, path: str) -> Star:
    """Star tables written by :func:`write_star`."""
    dims = {name: (spark.read.parquet(os.path.join(path, name)), key) for name, key in
            [("participant", "participant_id"), ("gun", "gun_id"), ("geography", "geo_id"), ("date", "date_id")]}
    fact = spark.read.parquet(os.path.join(path, "custody")).select(
        "custody_id", "participant_id", "gun_id", "geo_id", "date_id", "incident_id", "crime_gravity")
    return Star(fact, "custody_id", dims, {n: k for n, (_, k) in dims.items()})


_STARS: dict[tuple, str] = {}
STAR_INPUTS = ("custody_raw", "gravity_weights", "city_places", "date_rows")


def input_state(spark: SparkSession, sf_dir: str) -> tuple:
    """Number, size and latest change of the files behind the star, from their listing alone."""
    files = spark.read.format("binaryFile").load([table_path(sf_dir, name) for name in STAR_INPUTS])
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime"),
                           F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def star_tables(spark: SparkSession, sf_dir: str, rebuild: bool = False) -> Star:
    """The written star for ``sf_dir`` in this application, built on first use and after any change of its input.

    Reports share one star per application and input folder, as a warehouse would: the
    build writes Parquet under the shared scratch folder and every report reads it.
    """
    key = (spark.sparkContext.applicationId, sf_dir, input_state(spark, sf_dir))
    path = None if rebuild else _STARS.get(key)
    if path is None:
        path = scratch_path(spark, "star")
        star = build_star(spark, sf_dir)
        write_star(star, path)
        for table in [*star.held, *(dim for dim, _ in star.dims.values())]:
            table.unpersist()
        _STARS[key] = path
    return read_star(spark, path)


def fact_with(star: Star, *dims: str) -> DataFrame:
    """The fact joined to the named dimensions (broadcast after a size check)."""
    fact = star.fact
    for name in dims:
        dim, key = star.dims[name]
        fact = fact.join(checked_broadcast(dim.drop(*[c for c in dim.columns if c in fact.columns and c != key])), key)
    return fact


# ---------------------------------------------------------------- queries: inputs and star

def parse_gravity_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (weight file, category) with its integer weight."""
    return parse_weights(load_table(spark, sf_dir, "gravity_weights"))


def broken_weight_files(raw: DataFrame) -> DataFrame:
    """Names of weight files whose text is not one JSON object mapping categories to integers."""
    parsed = json_object("json_text")
    whole = F.exists(F.map_values(parsed), lambda v: v.isNull())
    return raw.where(parsed.isNull() | whole).select("dict_name")


def weight_file_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight files whose text is not one JSON object of integers, reported before validation."""
    return broken_weight_files(load_table(spark, sf_dir, "gravity_weights"))


def parse_city_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed city list; rows whose coordinates are not numbers are written aside."""
    good, bad = parse_places(load_table(spark, sf_dir, "city_places"))
    bad.write.mode("overwrite").parquet(scratch_path(spark, "rejected_places"))
    return good


def build_date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Date dimension; rows whose date part does not parse are written aside."""
    good, bad = date_dimension(load_table(spark, sf_dir, "date_rows"))
    bad.write.mode("overwrite").parquet(scratch_path(spark, "rejected_dates"))
    return good


def compute_crime_gravity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime gravity of every valid current custody row."""
    return valid_custody(spark, sf_dir, CHECK_COLS).select("custody_id", "crime_gravity")


def custody_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current custody rows that fail validation, with the first failed check."""
    raw = load_table(spark, sf_dir, "custody_raw").select(*CHECK_COLS)
    weights = parse_weights(load_table(spark, sf_dir, "gravity_weights"))
    checked = checked_custody(current_custody(raw), weights, load_table(spark, sf_dir, "date_rows"))
    return checked.where(F.col("reason").isNotNull()).select("custody_id", "loaded_at", "reason")


def build_participant_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Participant dimension: distinct (age group, gender, status, type) with dense keys in order of
    first appearance."""
    return build_dimension(valid_custody(spark, sf_dir, STAR_COLS), PARTICIPANT_COLS, "participant_id", "custody_id")


def build_gun_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gun dimension: distinct (stolen flag, gun type) pairs with dense keys in order of first appearance."""
    return build_dimension(valid_custody(spark, sf_dir, STAR_COLS), GUN_COLS, "gun_id", "custody_id")


def build_geography_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geography dimension: each distinct coordinate pair with its nearest listed city and state."""
    places, _ = parse_places(load_table(spark, sf_dir, "city_places"))
    return geography_dimension(valid_custody(spark, sf_dir, STAR_COLS), places)


def custody_late_share_by_state(spark: SparkSession, sf_dir: str, days: int = 30) -> DataFrame:
    """Per state and incident year, the share of valid custody rows that arrived over `days` days after the incident.

    Rows are counted per place, date and arrival first, so the join with the states does not see a large incident's rows.
    """
    valid = valid_custody(spark, sf_dir, STAR_COLS)
    places, _ = parse_places(load_table(spark, sf_dir, "city_places"))
    states = geography_dimension(valid, places).select(*GEO_COLS, "state_name")
    dates, _ = date_dimension(load_table(spark, sf_dir, "date_rows"))
    dates = dates.groupBy("date_id").agg(F.min(F.make_date("year", "month", "day")).alias("incident_date"))
    per = valid.groupBy(*GEO_COLS, F.col("date_fk").alias("date_id"), F.to_date("loaded_at").alias("arrived")).agg(
        F.count("*").alias("rows"))
    per = per.join(dates, "date_id", "left").join(states, GEO_COLS, "left")
    late = F.date_diff("arrived", "incident_date") > days
    out = per.groupBy("state_name", F.year("incident_date").alias("year")).agg(
        F.sum("rows").alias("custody_count"), F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_count"))
    return out.withColumn("late_share", F.col("late_count") / F.col("custody_count"))


def build_custody_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the five star tables anew (fact partitioned by year) and returns the fact read back."""
    return star_tables(spark, sf_dir, rebuild=True).fact


def check_star_keys_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys of the written star."""
    return check_star_keys(star_tables(spark, sf_dir), "custody")


def export_star_csv(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each star table as header CSV (overwriting) and report the rows read back."""
    star = star_tables(spark, sf_dir)
    out_dir = out_dir or scratch_path(spark, "star_csv")
    tables = {"custody": star.fact, **{n: d for n, (d, _) in star.dims.items()}}
    write_csv_tables(tables, out_dir)
    back = read_csv_tables(spark, {n: df.schema for n, df in tables.items()}, out_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in back.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_database_roundtrip(spark: SparkSession, sf_dir: str, url: str | None = None) -> DataFrame:
    """Append the star to a database (dimensions first) and scan the fact back in parallel.

    Without ``url`` an in-memory embedded Derby database private to this JVM is used,
    which only works in local mode; on a cluster pass the URL of a shared database.
    """
    from factmine.sources.jdbc import append_tables, read_partitioned
    import uuid
    star = star_tables(spark, sf_dir)
    url = url or f"jdbc:derby:memory:star_{uuid.uuid4().hex[:10]};create=true"
    ordered = [(n, d) for n, (d, _) in star.dims.items()] + [("custody", star.fact)]
    append_tables(ordered, url)
    return read_partitioned(spark, url, "custody", "custody_id", star.fact)


# ---------------------------------------------------------------- queries: reports

def report_custody_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Custody rows per (year, participant), by year then count descending."""
    counts = fact_with(star_tables(spark, sf_dir), "date").groupBy("year", "participant_id").agg(
        F.count(F.lit(1)).alias("custody_count"))
    ranked = position_column(counts.withColumn("_ny", -F.col("year")).withColumn("_nc", -F.col("custody_count")),
                             ["_ny", "_nc", "participant_id"])
    return ranked.select(F.col("position").cast("int"), "year", "participant_id", "custody_count")


def report_stolen_gravity_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per state, the share of crime gravity with a stolen gun."""
    fact = fact_with(star_tables(spark, sf_dir), "geography", "gun")
    return conditional_share(fact, ["state_name"], "crime_gravity", F.col("gun_stolen") == STOLEN,
                             "stolen_gravity_idx")


def report_monthly_gravity_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each month's gravity as a fraction of its year's."""
    agg = fact_with(star_tables(spark, sf_dir), "date").groupBy("year", "month").agg(
        F.sum("crime_gravity").alias("_g"))
    return share_of_parent(agg, ["year"], "_g", "gravity_percentage").select("year", "month", "gravity_percentage")


def city_state_gravity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gravity per (state, city) path beside its state's total."""
    agg = fact_with(star_tables(spark, sf_dir), "geography").groupBy("state_name", "city").agg(
        F.sum("crime_gravity").alias("city_gravity"))
    return parent_total(agg, ["state_name"], "city_gravity", "state_gravity")


def date_hierarchy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime gravity and custody count at every level of year, month and day, with the grand total."""
    fact = fact_with(star_tables(spark, sf_dir), "date")
    out = hierarchy_rollup(fact, ["year", "month", "day"], [F.sum("crime_gravity").alias("gravity"),
                                                            F.count(F.lit(1)).alias("custody_count")])
    return out.select("level", "year", "month", "day", "gravity", "custody_count")


def geography_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crime gravity and custody count per state, per city within state, and overall."""
    fact = fact_with(star_tables(spark, sf_dir), "geography")
    out = hierarchy_rollup(fact, ["state_name", "city"], [F.sum("crime_gravity").alias("gravity"),
                                                          F.count(F.lit(1)).alias("custody_count")])
    return out.select("level", "state_name", "city", "gravity", "custody_count")


CUBE_DIMS = ["year", "state_name", "participant_age_group", "gun_stolen"]


def gravity_cube(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """All 16 grouping sets of (year, state, age group, stolen flag), written as a table.

    The fact is first reduced to one row per (dimensions, incident), so the cube's
    expansion and the distinct-incident count work on that smaller table.
    """
    fact = fact_with(star_tables(spark, sf_dir), "date", "geography", "participant", "gun")
    fine = fact.groupBy(*CUBE_DIMS, "incident_id").agg(F.sum("crime_gravity").alias("_g"),
                                                       F.count(F.lit(1)).alias("_n"))
    cube = cube_aggregate(fine, CUBE_DIMS, [F.sum("_g").alias("gravity"), F.sum("_n").alias("custody_count"),
                                            F.count_distinct("incident_id").alias("incidents")])
    cube = cube.select("grouping_id", *CUBE_DIMS, "gravity", "custody_count", "incidents")
    path = out_dir or scratch_path(spark, "gravity_cube")
    cube.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _years(star: Star) -> list[int]:
    return [r[0] for r in star.dims["date"][0].select("year").distinct().orderBy("year").collect()]


def _age_year_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = star_tables(spark, sf_dir)
    fact = fact_with(star, "date", "participant")
    return dense_axes(fact, "participant_age_group", "year", _years(star),
                      {"custody_count": F.count(F.lit(1)), "gravity": F.sum("crime_gravity")},
                      {"custody_count": 0, "gravity": 0})


def dense_age_year_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and gravity for every age group x year, empty cells as 0."""
    grid = _age_year_grid(spark, sf_dir)
    return grid.select("participant_age_group", F.col("year").cast("int"), F.col("custody_count").cast("long"),
                       F.col("gravity").cast("long"))


def age_group_yearly_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gravity per age group and year with its relative change from the year before."""
    grid = _age_year_grid(spark, sf_dir).select("participant_age_group", F.col("year").cast("int"),
                                                F.col("gravity").cast("long"))
    out = period_change(grid, ["participant_age_group"], "year", "gravity", "prev_gravity", "change")
    return out.select("participant_age_group", "year", "gravity", "prev_gravity", "change")


def gravity_year_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gravity per year of the date dimension and its ratio to the previous year."""
    star = star_tables(spark, sf_dir)
    per_year = fact_with(star, "date").groupBy("year").agg(F.sum("crime_gravity").alias("_g"))
    years = star.dims["date"][0].select("year").distinct()
    grid = years.join(per_year, "year", "left").select("year", F.coalesce("_g", F.lit(0)).cast("long").alias("gravity"))
    out = period_change(grid, [], "year", "gravity", "_prev", "ratio", ratio=True)
    return out.select("year", "gravity", "ratio")


def approx_incidents_per_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct incidents per (state, year) by HyperLogLog++; exact row counts."""
    fact = fact_with(star_tables(spark, sf_dir), "date", "geography")
    out = fact.groupBy("state_name", "year").agg(F.approx_count_distinct("incident_id", 0.01).alias("_inc"),
                                                 F.count(F.lit(1)).alias("custody_count"))
    return out.select("state_name", "year", F.least("_inc", "custody_count").alias("incidents"), "custody_count")


def approx_gravity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of gravity per state (rank error 1/10000)."""
    fact = fact_with(star_tables(spark, sf_dir), "geography")
    out = fact.groupBy("state_name").agg(F.count(F.lit(1)).alias("n"),
                                         F.percentile_approx("crime_gravity", [0.5, 0.9], 10000).alias("_q"))
    return out.select("state_name", "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def incident_participant_index(spark: SparkSession, sf_dir: str, chunk_rows: int = 100_000) -> DataFrame:
    """Sorted distinct custody ids per incident.

    A hot incident can hold a large share of all rows, so ids are first sorted in
    chunks of consecutive id ranges (salted by ``custody_id / chunk_rows``), and the
    chunks of an incident are concatenated in chunk order.
    """
    valid = valid_custody(spark, sf_dir, ["incident_id"]).select("incident_id", "custody_id")
    chunks = valid.groupBy("incident_id", F.floor(F.col("custody_id") / chunk_rows).alias("_chunk")).agg(
        F.array_sort(F.collect_set("custody_id")).alias("_ids"))
    merged = chunks.groupBy("incident_id").agg(F.array_sort(F.collect_list(F.struct("_chunk", "_ids"))).alias("_c"))
    ids = F.flatten(F.transform("_c", lambda c: c["_ids"]))
    return merged.select("incident_id", F.size(ids).cast("long").alias("n"), ids.alias("custody_ids"))


# ---------------------------------------------------------------- queries: merges

CUTOFF = "2017-01-01 00:00:00"
MERGE_COLS = ["custody_id", "participant_status", "loaded_at"]
MERGE_BUCKETS = 16


def _split_at(raw: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(cutoff).cast("timestamp_ntz")
    base = latest_version(raw.where(F.col("loaded_at") < cut), "custody_id", "loaded_at")
    updates = latest_version(raw.where(F.col("loaded_at") >= cut), "custody_id", "loaded_at")
    return base, updates


def _bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("custody_id"), F.lit(buckets)).cast("int"))


def merge_custody(spark: SparkSession, table: str, updates: DataFrame, overwrite: bool, buckets: int) -> None:
    """Merge ``updates`` into the stored table at ``table`` (Parquet, partitioned by key bucket).

    Insert-only appends the new keys and leaves stored files untouched. Upsert rewrites
    only the buckets that updates touch: merged buckets are staged beside the table, then
    swapped in with a dynamic partition overwrite.
    """
    stored = spark.read.parquet(table)
    updates = _bucket(updates.select(*[c for c in stored.columns if c not in ("bucket", "origin")]), buckets)
    if not overwrite:
        fresh = updates.join(stored.select("custody_id"), "custody_id", "left_anti")
        fresh.withColumn("origin", F.lit("update")).select(*stored.columns).write.mode("append") \
            .partitionBy("bucket").parquet(table)
        return
    touched = updates.select("bucket").distinct()
    affected = stored.join(F.broadcast(touched), "bucket", "left_semi")
    merged = keyed_merge(affected.drop("origin").select(*updates.columns), updates, "custody_id", overwrite=True)
    staging = table.rstrip("/") + "_staging_" + os.urandom(4).hex()
    merged.select(*stored.columns).write.mode("overwrite").partitionBy("bucket").parquet(staging)
    spark.read.parquet(staging).select(*stored.columns).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def _merge_query(spark: SparkSession, sf_dir: str, overwrite: bool) -> DataFrame:
    raw = load_table(spark, sf_dir, "custody_raw").select(*MERGE_COLS)
    base, updates = _split_at(raw, CUTOFF)
    table = scratch_path(spark, "custody_merge")
    _bucket(base, MERGE_BUCKETS).withColumn("origin", F.lit("base")).write.mode("overwrite") \
        .partitionBy("bucket").parquet(table)
    merge_custody(spark, table, updates, overwrite, MERGE_BUCKETS)
    return spark.read.parquet(table).select(*MERGE_COLS, "origin")


def custody_insert_only_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base as of the cutoff, later arrivals inserted only for new custody ids."""
    return _merge_query(spark, sf_dir, overwrite=False)


def custody_upsert_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base as of the cutoff, later versions replacing earlier ones."""
    return _merge_query(spark, sf_dir, overwrite=True)
