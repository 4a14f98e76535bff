"""Join operators: lookups, nearest place, as-of neighbours and keyed merges."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmine.session import ensure_checkpoint_dir

# A dimension side is broadcast by hint only when its row count is checked against this.
BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` when it has at most ``max_rows`` rows, else leave it to the planner.

    Beyond the limit the planner falls back to a shuffled join (and adaptive execution
    may still broadcast it if the runtime size turns out small).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def lookup_join(fact: DataFrame, dim: DataFrame, on: list[tuple[str, str]], cols: list[str],
                on_miss: str = "keep") -> DataFrame:
    """Equi-join ``fact`` to a cached lookup ``dim`` and add ``cols``.

    ``on`` pairs fact columns with dim columns. ``on_miss``: 'keep' (nulls), 'drop' or
    'error' (the job fails on the first unmatched row).
    """
    renamed = dim.select(*[F.col(d).alias(f"_lk_{d}") for _, d in on],
                         *[F.col(c) for c in cols if c not in {d for _, d in on}])
    cond = [fact[f] == F.col(f"_lk_{d}") for f, d in on]
    flag = F.col(f"_lk_{on[0][1]}")
    joined = fact.join(checked_broadcast(renamed), cond, "left")
    if on_miss == "drop":
        joined = joined.where(flag.isNotNull())
    elif on_miss == "error":
        miss = F.raise_error(F.lit("lookup miss")).cast("boolean")
        joined = joined.where(F.when(flag.isNull(), miss).otherwise(F.lit(True)))  # a filter always runs
    return joined.drop(*[f"_lk_{d}" for _, d in on])


def attach_key(fact: DataFrame, dim: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Replace the attribute columns ``cols`` of ``fact`` by the dimension key; nulls match nulls."""
    side = dim.select(F.col(key), *[F.col(c).alias(f"_dk_{c}") for c in cols])
    cond = [fact[c].eqNullSafe(F.col(f"_dk_{c}")) for c in cols]
    return fact.join(side, cond, "left").drop(*[f"_dk_{c}" for c in cols])


# Place tables up to this size are searched inside the tasks that hold the points.
SHIPPED_PLACES = 50_000
# Larger ones are cut into tiles of about so many places, up to 32 x 32 tiles; a task searches a tile for about so many points.
TILE_PLACES, MAX_STRIPS, TASK_POINTS = 16_384, 32, 100_000
# Points are split until so few pairs of a point and a place are left to compare, or so few points.
LEAF_PAIRS, LEAF_POINTS = 16_384, 64


def closest(x: np.ndarray, y: np.ndarray, qx: np.ndarray, qy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point (x, y), the index of its closest place (qx, qy) and the distance; the first place wins a tie.

    The points are halved again and again along the longer side of their bounding box. Each part drops the places
    that are farther from its box than the far side of the box is from some other place, so few are left to compare.
    """
    best, dist = np.zeros(len(x), np.int64), np.zeros(len(x))
    parts = [(np.arange(len(x)), np.arange(len(qx)))] if len(x) else []
    while parts:
        own, some = parts.pop()
        px, py = x[own], y[own]
        x0, x1, y0, y1 = px.min(), px.max(), py.min(), py.max()
        left, right, low, high = qx[some] - x0, qx[some] - x1, qy[some] - y0, qy[some] - y1
        near = np.maximum(np.maximum(-left, right), 0) ** 2 + np.maximum(np.maximum(-low, high), 0) ** 2
        far = np.maximum(left, -right) ** 2 + np.maximum(low, -high) ** 2
        keep = near <= far.min() * (1 + 1e-9)
        if keep.any():  # else a coordinate is not a number
            some = some[keep]
        if len(own) > LEAF_POINTS and len(own) * len(some) > LEAF_PAIRS:
            halves = np.argpartition(px if x1 - x0 > y1 - y0 else py, len(own) // 2)
            parts += [(own[half], some) for half in np.split(halves, [len(own) // 2])]
            continue
        dx, dy = px[:, None] - qx[some], py[:, None] - qy[some]
        d = np.sqrt(dx * dx + dy * dy)
        i = d.argmin(axis=1)
        best[own], dist[own] = some[i], d[np.arange(len(i)), i]
    return best, dist


def _points_and_places(points: DataFrame, places: DataFrame, point_xy: tuple[str, str], place_xy: tuple[str, str],
                       place_id: str, cols: list[str], keep: list[str] | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Points (_x, _y, keep), places (_qx, _qy, _pid, cols), both without null coordinates, and the schema of matches.

    The points are made distinct unless columns of theirs are kept.
    """
    pts = points.select(F.col(point_xy[0]).alias("_x"), F.col(point_xy[1]).alias("_y"), *(keep or [])).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    plc = places.select(F.col(place_xy[0]).cast("double").alias("_qx"), F.col(place_xy[1]).cast("double").alias("_qy"),
                        F.col(place_id).alias("_pid"), *cols).where(F.col("_qx").isNotNull() & F.col("_qy").isNotNull())
    types, own = dict(places.dtypes), dict(points.dtypes)
    return pts if keep else pts.distinct(), plc, ", ".join([
        "_x double, _y double", *[f"{c} {own[c]}" for c in keep or []], f"_pid {types[place_id]}",
        *[f"{c} {types[c]}" for c in cols], "distance double"])


def _matches(points: pd.DataFrame, places: pd.DataFrame, cols: list[str], keep: list[str] | None = None) -> pd.DataFrame:
    x, y = points["_x"].to_numpy(float), points["_y"].to_numpy(float)
    best, dist = closest(x, y, places["_qx"].to_numpy(float), places["_qy"].to_numpy(float))
    return pd.DataFrame({"_x": x, "_y": y} | {c: points[c].to_numpy() for c in keep or []}
                        | {c: places[c].to_numpy()[best] for c in ["_pid", *cols]} | {"distance": dist})


def nearest_shipped(points: DataFrame, places: DataFrame, point_xy: tuple[str, str], place_xy: tuple[str, str],
                    place_id: str, cols: list[str], keep: list[str] | None = None) -> DataFrame | None:
    """Nearest place for each distinct point, with the place table shipped to every task.

    Used when the place table has at most ``SHIPPED_PLACES`` rows (checked here; returns
    None above it). Ties go to the smaller place id. Points with a null coordinate are not matched.
    """
    pts, plc, schema = _points_and_places(points, places, point_xy, place_xy, place_id, cols, keep)
    if plc.limit(SHIPPED_PLACES + 1).count() > SHIPPED_PLACES:
        return None
    table = plc.orderBy("_pid").toPandas()

    def run(batches):
        if not len(table):
            return
        held = []
        for pdf in batches:  # many points at once lie closer together, which spares comparisons
            held.append(pdf)
            if sum(map(len, held)) >= TASK_POINTS:
                yield _matches(pd.concat(held), table, cols, keep)
                held = []
        if held:
            yield _matches(pd.concat(held), table, cols, keep)

    found = pts.mapInPandas(run, schema)
    return found.withColumnsRenamed({"_x": point_xy[0], "_y": point_xy[1], "_pid": place_id})


def _tiles(plc: DataFrame, cell: float | None) -> tuple[Callable[[str, str], F.Column], int]:
    """The number of the tile at (x, y), as a function of two columns, and how many numbers there are.

    Tiles are strips of equally many places by x, each cut in the same way by y.
    """
    n, width, height = plc.agg(F.count("*"), F.max("_qx") - F.min("_qx"), F.max("_qy") - F.min("_qy")).first()
    wanted = math.ceil(math.sqrt(n / TILE_PLACES)) if cell is None else math.ceil(min(max(width or 0, height or 0) / cell, math.sqrt(n)))
    strips = min(max(wanted, 1), MAX_STRIPS)
    shares = [i / strips for i in range(1, strips)]
    if not shares:
        return lambda x, y: F.lit(0), 1

    def part(col: str, cuts) -> F.Column:
        return F.size(F.filter(cuts, lambda cut: cut < F.col(col)))

    across = F.lit([float(c) for c in plc.approxQuantile("_qx", shares, 0.1 / strips)])
    found = dict(plc.groupBy(part("_qx", across)).agg(F.percentile_approx("_qy", shares, 10 * strips)).collect())  # one row a strip
    cuts = F.array(*[F.lit(found.get(i, shares)) for i in range(strips)])
    return lambda x, y: part(x, across) * strips + part(y, F.get(cuts, part(x, across))), strips * strips


def nearest_join(points: DataFrame, places: DataFrame, point_xy: tuple[str, str], place_xy: tuple[str, str],
                 place_id: str, cols: list[str], cell: float | None = None, keep: list[str] | None = None) -> DataFrame:
    """For each distinct point, the nearest place by planar distance; ties go to the smaller id.

    A place table small enough to ship to every task is searched there (``nearest_shipped``).
    A larger one is cut into tiles. Each point is first compared with the places of its own
    tile, then with those of the few other tiles that reach as near as the place found.
    ``cell`` asks for tiles of about that width, whatever the size of the table.

    Returns one row per distinct non-null (x, y) of ``points`` with ``place_id``,
    ``cols`` and ``distance``. Points with a null coordinate are not matched. ``keep`` names
    columns of ``points`` to return as well; its rows must then be distinct already.
    """
    if cell is None:
        shipped = nearest_shipped(points, places, point_xy, place_xy, place_id, cols, keep)
        if shipped is not None:
            return shipped
    ensure_checkpoint_dir(points.sparkSession)
    keep = keep or []
    pts, plc, schema = _points_and_places(points, places, point_xy, place_xy, place_id, cols, keep)
    names = {"_x": point_xy[0], "_y": point_xy[1], "_pid": place_id}
    tile, tiles = _tiles(plc, cell)
    plc = plc.withColumn("_tile", tile("_qx", "_qy")).checkpoint()
    boxes = plc.groupBy("_tile").agg(F.min("_qx"), F.max("_qx"), F.min("_qy"), F.max("_qy")).orderBy("_tile").collect()  # at most 1,024
    if not boxes:
        return points.sparkSession.createDataFrame([], schema).withColumnsRenamed(names)
    numbers, (x0, x1, y0, y1) = np.array([b[0] for b in boxes], np.int32), np.array([b[1:] for b in boxes], float).T

    def away(left, right, low, high, which=slice(None)) -> np.ndarray:
        """Distance of tiles from a box, or from points given as columns."""
        dx = np.maximum(np.maximum(x0[which] - right, left - x1[which]), 0)
        dy = np.maximum(np.maximum(y0[which] - high, low - y1[which]), 0)
        return np.sqrt(dx * dx + dy * dy)

    def others(found: pd.DataFrame, own: int) -> list[np.ndarray]:
        """The other tiles that may hold a nearer place; most tiles are too far from all the points."""
        x, y, reach = (found[c].to_numpy(float) for c in ("_x", "_y", "distance"))
        far = away(x.min(), x.max(), y.min(), y.max()) > reach.max() * (1 + 1e-9)
        some = np.flatnonzero(~far & (numbers != own))
        open_ = ~(away(x[:, None], x[:, None], y[:, None], y[:, None], some) > reach[:, None] * (1 + 1e-9))
        out = [numbers[:0]] * len(found)
        for i in np.flatnonzero(open_.any(axis=1)):
            out[i] = numbers[some[open_[i]]]
        return out

    def search(wanted: DataFrame) -> DataFrame:
        """Each point's nearest place in the tile it asks for; the points of a busy tile are dealt to several tasks."""
        counts = dict(wanted.groupBy("_tile").count().collect())  # one row a tile
        parts = F.get(F.lit([math.ceil(counts.get(i, 0) / TASK_POINTS) for i in range(tiles)]), F.col("_tile"))
        left = wanted.withColumn("_part", F.pmod(F.xxhash64("_x", "_y"), parts).cast("int"))
        right = plc.where(parts > 0).withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))

        def run(own: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
            if not len(own) or not len(tile):
                return pd.DataFrame(columns=["_x", "_y", *keep, "_pid", *cols, "distance", "_others"])
            found = _matches(own, tile.sort_values("_pid", kind="stable", na_position="first"), cols, keep)
            return found.assign(_others=others(found, tile["_tile"].iloc[0]))

        return left.groupBy("_tile", "_part").cogroup(right.groupBy("_tile", "_part")).applyInPandas(
            run, f"{schema}, _others array<int>").checkpoint()

    # Points in a tile without places begin in the next one that has some.
    home = F.lit([int(numbers[min(i, len(numbers) - 1)]) for i in np.searchsorted(numbers, np.arange(tiles))])
    found = search(pts.withColumn("_tile", F.get(home, tile("_x", "_y"))))
    open_ = found.where(F.size("_others") > 0)
    more = search(open_.select("_x", "_y", *keep, F.explode("_others").alias("_tile")))
    best = open_.unionByName(more).groupBy("_x", "_y", *keep).agg(
        F.min_by(F.struct("_pid", *cols, "distance"), F.struct("distance", "_pid")).alias("_best"))
    return found.where(F.size("_others") == 0).drop("_others").unionByName(
        best.select("_x", "_y", *keep, "_best.*")).withColumnsRenamed(names)


def asof_neighbours(df: DataFrame, by: list[str], ts: str, id_col: str,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Per row, the id of the group's latest strictly earlier and earliest strictly later row.

    Earlier ties on time go to the larger id, later ties to the smaller id. ``same_time``
    flags another row of the group at exactly the same time.

    The window runs over distinct (group, time) rows. So that one hot group cannot land
    in one task, times are also cut into global range buckets: neighbours are found
    inside each (group, bucket), and the rows at bucket edges take the tail or head of
    the adjacent non-empty bucket from a small per-(group, bucket) summary.
    """
    from factmine.operators.ordering import ROWS_PER_BUCKET, epoch_micros, join_null_safe, range_buckets
    times = df.groupBy(*by, ts).agg(F.max(id_col).alias("_last_id"), F.min(id_col).alias("_first_id"),
                                    F.count(F.lit(1)).alias("_n"))
    times = times.withColumn("_t", epoch_micros(ts, dict(df.dtypes)[ts]))
    times, _ = range_buckets(times, "_t", rows_per_bucket or ROWS_PER_BUCKET)
    w = Window.partitionBy(*by, "_bucket").orderBy("_t")
    times = times.withColumn("_prev", F.lag("_last_id").over(w)).withColumn("_next", F.lead("_first_id").over(w))
    edges = times.groupBy(*by, "_bucket").agg(F.max_by("_last_id", "_t").alias("_tail"),
                                               F.min_by("_first_id", "_t").alias("_head"))
    wb = Window.partitionBy(*by).orderBy("_bucket")
    edges = edges.select(*by, "_bucket", F.lag("_tail").over(wb).alias("_ptail"),
                         F.lead("_head").over(wb).alias("_nhead"))
    times = join_null_safe(times, edges, by + ["_bucket"], "left")
    times = times.select(*by, ts, F.coalesce("_prev", "_ptail").alias("prev_id"),
                         F.coalesce("_next", "_nhead").alias("next_id"), (F.col("_n") > 1).alias("same_time"))
    return join_null_safe(df, times, by + [ts])


def keyed_merge(base: DataFrame, updates: DataFrame, key: str, overwrite: bool) -> DataFrame:
    """Dictionary merge: one row per key of either side with an ``origin`` column.

    ``overwrite=False`` inserts only absent keys (base wins); ``True`` upserts (updates win).
    """
    cols = [c for c in base.columns]
    b = base.select(*cols, F.lit("base").alias("origin"))
    u = updates.select(*cols, F.lit("update").alias("origin"))
    if overwrite:
        return u.unionByName(b.join(updates.select(key), key, "left_anti"))
    return b.unionByName(u.join(base.select(key), key, "left_anti"))
