"""The camera dimension: signal sites, speed pick lists, coordinates and spans.

Signal (red-light and over-height) cameras come from portal site pages and
speed cameras from the ``Violation Locations`` pick list of the latest valid
location-performance report definition.  Coordinates come from geocoder
answers and activity dates from the loaded facts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycams.fs import newest_edition, write_edition
from citycams.functions.address import standardize_address as _standardize
from citycams.functions.dates import REPORT_DATE, parse_date
from citycams.functions.text import blank_to_null, split_location_label, trim_ws, whole_number
from citycams.operators.checks import foreign_key_failures, orphans
from citycams.operators.dedup import latest_per_key
from citycams.operators.geocode import DEFAULT_CITY_SUFFIX, DEFAULT_MIN_SCORE, best_candidates, geocode
from citycams.operators.periods import merged_periods
from citycams.operators.similar_text import most_similar
from citycams.plans.amber import load_amber_rejects
from citycams.plans.traffic import camera_activity_span, load_traffic_counts, traffic_load
from citycams.plans.violations import load_violations, violation_load
from citycams.schemas import CAM_LOCATIONS, category_seed
from citycams.session import run_path
from citycams.sources.definitions import decoded, latest_valid, list_order, pick_list
from citycams.sources.landing import landed
from citycams.sources.portal import deployment_rows, selector_options, site_fields

SPEED_REPORT = "LOCATION PERFORMANCE DETAIL"
SPEED_PICK_LIST = "Violation Locations"
INVALID_ID = "INVALID"
#: Metres, of the sphere that distances are measured on.
EARTH_RADIUS = 6_371_000.0
CAMERA_STATE = ["cam_type", "address", "speed_limit", "status"]


def _pages(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return landed(spark, root, "portal_pages").where(F.col("kind") == kind)


def _definitions(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "report_definitions")


def _geocoder(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "geocode_results")


# ------------------------------------------------------------ portal pages
def camera_page_extract(spark: SparkSession, root: str) -> DataFrame:
    """Site code, address and labelled fields of every site page."""
    pages = site_fields(_pages(spark, root, "site").select("page_id", "html"))
    return pages.select(
        "page_id", "site_code", "location", "jurisdiction", "date_created", "created_by",
        "effective_date", "speed_limit", "status", F.col("page_cam_type").alias("cam_type"),
    )


def overheight_camera_list(spark: SparkSession, root: str) -> DataFrame:
    """Over-height cameras offered by the location selector pages."""
    options = selector_options(_pages(spark, root, "site_list").select("page_id", "html"))
    return options.groupBy("page_id", "code").agg(F.min_by("description", "pos").alias("description"))


def deployment_extract(spark: SparkSession, root: str) -> DataFrame:
    """Complete deployment rows of every monthly deployment page."""
    return deployment_rows(_pages(spark, root, "deployments").select("page_id", "html"))


def deployment_range_filter(
    spark: SparkSession, root: str, s: str = "2023-04-01", e: str = "2023-04-30"
) -> DataFrame:
    """Deployments lying wholly inside ``s``..``e``; an overlap is not enough."""
    deployments = deployment_extract(spark, root)
    inside = (F.to_date("start_time") >= F.lit(s).cast("date")) & (F.to_date("end_time") <= F.lit(e).cast("date"))
    return deployments.where(inside).select("page_id", "row_pos", "id", "start_time", "end_time", "location")


def _join_on_location_day(rows: DataFrame, per_day: DataFrame) -> DataFrame:
    """Join a per-(location, day) summary back; a null location matches itself."""
    other = per_day.withColumnRenamed("location", "__loc").withColumnRenamed("day", "__day")
    cond = F.col("location").eqNullSafe(F.col("__loc")) & (F.col("day") == F.col("__day"))
    return rows.join(other, cond).drop("__loc", "__day")


def deployment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping or touching deployments per location merged into periods.

    A period starts where a deployment begins after every earlier one (by
    start) has ended.  The running maximum end and the running period count
    are computed in two levels so no window holds a whole location: within
    each (location, start day), and across one summary row per
    (location, day).
    """
    key = ["start_time", "end_time", "page_id", "row_pos"]
    d = deployment_extract(spark, root).where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    ).withColumn("day", F.to_date("start_time"))
    earlier = Window.unboundedPreceding, -1
    in_day = Window.partitionBy("location", "day").orderBy(*key)
    by_day = Window.partitionBy("location").orderBy("day")

    days = d.groupBy("location", "day").agg(F.max("end_time").alias("day_end"))
    days = days.withColumn("end_before_day", F.max("day_end").over(by_day.rowsBetween(*earlier)))
    local = d.withColumn("end_before_in_day", F.max("end_time").over(in_day.rowsBetween(*earlier)))
    flagged = _join_on_location_day(local, days.select("location", "day", "end_before_day")).withColumn(
        "prev_end", F.greatest("end_before_in_day", "end_before_day")
    ).withColumn(
        "new_period", F.when(F.col("prev_end").isNull() | (F.col("start_time") > F.col("prev_end")), 1).otherwise(0)
    )
    starts = flagged.groupBy("location", "day").agg(F.sum("new_period").alias("day_starts"))
    starts = starts.withColumn(
        "starts_before_day", F.coalesce(F.sum("day_starts").over(by_day.rowsBetween(*earlier)), F.lit(0))
    )
    numbered = _join_on_location_day(flagged, starts.select("location", "day", "starts_before_day")).withColumn(
        "period",
        F.col("starts_before_day") + F.sum("new_period").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy("location", "period").agg(
        F.min("start_time").alias("period_start"),
        F.max("end_time").alias("period_end"),
        F.count(F.lit(1)).alias("deployments"),
    ).drop("period")


def deployment_officer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Deployments, hours, issued and rejected per officer and month."""
    d = deployment_extract(spark, root)
    seconds = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    return d.groupBy("officer", F.trunc(F.to_date("start_time"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("deployments"),
        (F.sum(seconds).cast("double") / 3600.0).alias("hours"),
        F.sum(whole_number("issued", "bigint")).cast("bigint").alias("issued"),
        F.sum(whole_number("rejected", "bigint")).cast("bigint").alias("rejected"),
    )


def clashing_deployments(deployments: DataFrame) -> DataFrame:
    """Pairs of deployments that place one officer at two locations at once.

    ``a`` starts first, then ends first, then has the smaller location.  Periods that only
    touch do not clash, nor do those that end at or before their start.  Each deployment
    meets the later ones of its officer by the days that it covers.
    """
    named = (trim_ws("officer") != "") & (trim_ws("location") != "")
    periods = (
        deployments.where(named & (F.col("end_time") > F.col("start_time")))
        .select("officer", "location", "start_time", "end_time")
        .distinct()
    )
    order = ("start_time", "end_time", "location")
    days = F.sequence(F.to_date("start_time"), F.to_date("end_time"))
    first = periods.select("officer", F.struct(*order).alias("a"), F.explode(days).alias("day"))
    second = periods.select("officer", F.struct(*order).alias("b"), F.to_date("start_time").alias("day"))
    pairs = first.join(second, ["officer", "day"]).where(
        (F.col("a") < F.col("b"))
        & (F.col("a.location") != F.col("b.location"))
        & (F.col("b.start_time") < F.col("a.end_time"))
    )
    return pairs.select(
        "officer",
        *[
            F.col(f"{side}.{column}").alias(f"{name}_{side}")
            for side in "ab"
            for column, name in (("location", "location"), ("start_time", "start"), ("end_time", "end"))
        ],
        F.col("b.start_time").alias("overlap_start"),
        F.least("a.end_time", "b.end_time").alias("overlap_end"),
    )


def deployment_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Officers recorded at two places at once in the camera deployments."""
    return clashing_deployments(deployment_extract(spark, root))


# ------------------------------------------------------- report definitions
def report_parameter_scan(spark: SparkSession, root: str) -> DataFrame:
    """Parameters of every valid report definition, one row per position."""
    docs = decoded(_definitions(spark, root)).where(F.col("valid") & F.col("doc.Parameters").isNotNull())
    params = docs.select("def_id", "doc", F.posexplode("doc.Parameters").alias("parm_pos", "p"))
    return params.select(
        "def_id",
        F.col("parm_pos").cast("int"),
        F.col("doc.Definition.ReportName").alias("report_name"),
        F.col("p.ParmTitle").alias("parm_title"),
        F.col("p.ParmDataType").alias("parm_data_type"),
        F.col("p.ParmValue").alias("parm_value"),
        F.coalesce(F.size("p.ParmList"), F.lit(0)).cast("int").alias("list_size"),
    )


def listed_speed_cameras(docs: DataFrame) -> DataFrame:
    """Speed cameras of each decoded definition: (def_id, location_code, location)."""
    code, rest = split_location_label(F.col("description"))
    named = pick_list(docs, SPEED_PICK_LIST).select(
        "def_id", code.alias("location_code"), blank_to_null(rest).alias("location"), "parm_pos", "entry_pos"
    ).where(F.col("location_code").isNotNull() & (F.col("location_code") != ""))
    return named.groupBy("def_id", "location_code").agg(F.min_by("location", list_order()).alias("location"))


def speed_cameras(definitions: DataFrame) -> DataFrame:
    """Speed cameras of the latest valid pick list: (location_code, location)."""
    return listed_speed_cameras(latest_valid(definitions, SPEED_REPORT)).drop("def_id")


def speed_camera_list(spark: SparkSession, root: str) -> DataFrame:
    """Speed camera code and address from the latest location pick list."""
    return speed_cameras(_definitions(spark, root))


def location_lookup(spark: SparkSession, root: str, extra_ids: tuple[str, ...] = (INVALID_ID,)) -> DataFrame:
    """Address of each pick-list id (plus ``extra_ids``): first entry by position."""
    entries = pick_list(latest_valid(_definitions(spark, root), SPEED_REPORT))
    first = entries.groupBy(F.col("value").alias("location_id")).agg(
        F.min_by("description", list_order()).alias("description")
    )
    extra = spark.createDataFrame([(i,) for i in extra_ids], "location_id string")
    ids = first.select("location_id").unionByName(extra).where(F.col("location_id").isNotNull()).distinct()
    _, rest = split_location_label(F.col("description"))
    return ids.join(first, "location_id", "left").select("location_id", rest.alias("address"))


# ------------------------------------------------------------- geocoding
def camera_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null addresses of signal site pages and speed cameras."""
    signal = camera_page_extract(spark, root).select(F.col("location").alias("address"))
    speed = speed_camera_list(spark, root).select(F.col("location").alias("address"))
    return signal.unionByName(speed).where(F.col("address").isNotNull()).distinct()


def standardize_address(spark: SparkSession, root: str) -> DataFrame:
    """Each camera address with its standardized form for geocoding."""
    return camera_addresses(spark, root).select("address", _standardize("address").alias("standardized"))


def geocode_join(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates per camera address from the geocoder's first answer."""
    return geocode(camera_addresses(spark, root), _geocoder(spark, root))


def address_match(spark: SparkSession, root: str, min_similarity: float = 0.5) -> DataFrame:
    """A suggested place for each camera address that the geocoder could not place.

    The suggestion is the most similar address that the geocoder did place, compared by
    sequences of three letters.  All values are null if none is similar enough.
    """
    answers = _geocoder(spark, root)
    city = F.lit(DEFAULT_CITY_SUFFIX)
    street = F.expr(f"left(query, length(query) - {len(DEFAULT_CITY_SUFFIX)})").alias("text")
    placed = best_candidates(answers).where((F.col("score") > DEFAULT_MIN_SCORE) & F.endswith("query", city))
    placed = placed.select(F.col("query").alias("matched_query"), F.col("y").alias("lat"), F.col("x").alias("long"), street)
    lost = geocode(camera_addresses(spark, root), answers).where("lat is null or long is null").select("address", street)
    best = most_similar(lost, placed, min_similarity)
    found = best.join(placed.withColumnRenamed("text", "matched"), "matched")
    return lost.join(found, "text", "left").select("address", "matched_query", "similarity", "lat", "long")


# ------------------------------------------------------------ camera rows
def _with_span(cams: DataFrame, spans: DataFrame) -> DataFrame:
    return cams.join(spans, "location_code", "left")


def signal_camera_rows(spark: SparkSession, root: str, spans: DataFrame | None = None) -> DataFrame:
    """Red-light and over-height camera rows from their latest site page."""
    pages = landed(spark, root, "portal_pages").where(F.col("kind") == "site").select("page_id", "fetched_at")
    extracted = camera_page_extract(spark, root).where(F.col("site_code").isNotNull()).join(pages, "page_id")
    latest = latest_per_key(
        extracted.withColumnRenamed("site_code", "location_code"), ["location_code"], ("fetched_at", "page_id")
    )
    coords = geocode(latest.select(F.col("location").alias("address")), _geocoder(spark, root))
    spans = camera_activity_span(spark, root) if spans is None else spans
    cams = _with_span(latest, spans).join(coords, F.col("location") == F.col("address"), "left")
    effective = F.coalesce(parse_date("effective_date", REPORT_DATE, "MMM dd, yyyy"), F.col("first_day"))
    return cams.select(
        "location_code",
        F.col("location").alias("locationdescription"),
        F.col("lat").try_cast("decimal(6,4)").alias("lat"),
        F.col("long").try_cast("decimal(6,4)").alias("long"),
        "cam_type",
        effective.alias("effective_date"),
        F.col("last_day").alias("last_record"),
        F.datediff(F.col("last_day"), effective).alias("days_active"),
        F.coalesce(F.col("speed_limit").try_cast("int"), F.lit(0)).alias("speed_limit"),
        (F.col("status") == "Active").alias("status"),
    )


def speed_camera_rows(spark: SparkSession, root: str, spans: DataFrame | None = None) -> DataFrame:
    """Speed camera rows; a camera whose address fails to geocode is dropped."""
    cams = speed_camera_list(spark, root)
    coords = geocode(cams.select(F.col("location").alias("address")), _geocoder(spark, root))
    spans = camera_activity_span(spark, root) if spans is None else spans
    located = cams.join(coords, F.col("location") == F.col("address"), "left")
    has_address = F.col("location").isNotNull() & (F.col("location") != "")
    bad = F.coalesce(F.col("lat"), F.lit(0.0)) == 0.0
    bad = bad | (F.coalesce(F.col("long"), F.lit(0.0)) == 0.0)
    kept = located.where(~(has_address & bad))
    rows = _with_span(kept, spans)
    return rows.select(
        "location_code",
        F.col("location").alias("locationdescription"),
        F.col("lat").try_cast("decimal(6,4)").alias("lat"),
        F.col("long").try_cast("decimal(6,4)").alias("long"),
        F.lit("SC").alias("cam_type"),
        F.col("first_day").alias("effective_date"),
        F.col("last_day").alias("last_record"),
        F.datediff(F.col("last_day"), F.col("first_day")).alias("days_active"),
        F.lit(None).cast("int").alias("speed_limit"),
        F.lit(None).cast("boolean").alias("status"),
    )


def camera_dimension(spark: SparkSession, root: str, spans: DataFrame | None = None) -> DataFrame:
    """Signal cameras, then speed cameras; the later one wins a shared code."""
    spans = camera_activity_span(spark, root) if spans is None else spans
    signal = signal_camera_rows(spark, root, spans).withColumn("__order", F.lit(1))
    speed = speed_camera_rows(spark, root, spans).withColumn("__order", F.lit(2))
    both = signal.unionByName(speed)
    return latest_per_key(both, ["location_code"], ("__order",)).select(*CAM_LOCATIONS.column_names)


def neighbours(places: DataFrame, metres: float) -> DataFrame:
    """Pairs of places (``code``, ``lat``, ``long``) that lie at most ``metres`` apart.

    Each pair comes once, with the smaller code first.  Places are sorted into cubes with
    edges of this length in space, so a neighbour lies in the same cube or one beside it,
    also at the poles and the date line.
    """
    if metres <= 0:
        raise ValueError("the distance must be above 0")
    lat, long = F.radians(F.col("lat").cast("double")), F.radians(F.col("long").cast("double"))
    points = places.select("code", lat.alias("lat"), long.alias("long")).withColumns(
        {
            "x": F.cos("lat") * F.cos("long"),
            "y": F.cos("lat") * F.sin("long"),
            "z": F.sin("lat"),
        }
    )
    cube = [F.floor(F.col(axis) * EARTH_RADIUS / metres) for axis in "xyz"]
    at = points.select(F.struct("code", "lat", "long").alias("a"), F.struct(*[c.alias(n) for c, n in zip(cube, "xyz")]).alias("cube"))
    beside = F.array(*[F.struct(*[c.alias(n) for c, n in zip(moved, "xyz")]) for moved in product(*[[c - 1, c, c + 1] for c in cube])])
    around = points.select(F.struct("code", "lat", "long").alias("b"), F.explode(beside).alias("cube"))
    half = (
        F.pow(F.sin((F.col("a.lat") - F.col("b.lat")) / 2), 2)
        + F.cos("a.lat") * F.cos("b.lat") * F.pow(F.sin((F.col("a.long") - F.col("b.long")) / 2), 2)
    )
    distance = 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    pairs = at.join(around, "cube").where("a.code < b.code")
    return pairs.select(F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b"), distance.alias("distance")).where(
        F.col("distance") <= metres
    )


def camera_neighbours(spark: SparkSession, root: str, metres: float = 500) -> DataFrame:
    """Cameras at most ``metres`` apart: sites covered twice or recorded under two codes."""
    no_spans = spark.createDataFrame([], "location_code string, first_day date, last_day date")
    located = [
        rows(spark, root, no_spans).where("lat is not null and long is not null").select("location_code", "lat", "long", F.lit(rank).alias("rank"))
        for rank, rows in enumerate((signal_camera_rows, speed_camera_rows))
    ]
    cameras = latest_per_key(located[0].unionByName(located[1]), ["location_code"], ["rank"])
    return neighbours(cameras.withColumnRenamed("location_code", "code"), metres)


def signal_camera_records(pages: DataFrame) -> DataFrame:
    """What each signal camera's pages said, and until when: one row per camera and fetch."""
    fetched = site_fields(pages.select("page_id", "html", "fetched_at")).select(
        F.col("site_code").alias("location_code"), "fetched_at", "page_id",
        F.col("page_cam_type").alias("cam_type"), F.col("location").alias("address"), "speed_limit", "status",
    )
    fetched = fetched.where("location_code is not null and fetched_at is not null")
    records = latest_per_key(fetched, ["location_code", "fetched_at"], ["page_id"])
    following = Window.partitionBy("location_code").orderBy("fetched_at")
    return records.select(
        F.lit("signal").alias("feed"), "location_code", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(following).alias("valid_to"), *CAMERA_STATE,
    )


def speed_camera_records(definitions: DataFrame) -> DataFrame:
    """What each full list said of its speed cameras, and until when."""
    has_list = F.exists("doc.Parameters", lambda p: (p["ParmTitle"] == SPEED_PICK_LIST) & p["ParmList"].isNotNull())
    docs = decoded(definitions).where((F.col("report_name") == SPEED_REPORT) & F.col("valid") & has_list)
    lists = docs.where("fetched_at is not null").groupBy("fetched_at").agg(F.max("def_id").alias("def_id"))
    # One row per fetched list, so this window is small.
    following = Window.partitionBy(F.lit(0)).orderBy("fetched_at")
    held = lists.select("def_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(following).alias("valid_to"))
    return listed_speed_cameras(docs).join(held, "def_id").select(
        F.lit("speed").alias("feed"), "location_code", "valid_from", "valid_to", F.lit("SC").alias("cam_type"),
        F.col("location").alias("address"), *(F.lit(None).cast("string").alias(c) for c in ("speed_limit", "status")),
    )


def camera_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every state of each camera's record, with the period in which it held.

    A signal camera's record holds until its next page.  A speed camera's also ends with the
    first list that lacks it.  The history is written as a new edition to ``folder``, by
    default one below the checkpoint folder.
    """
    records = signal_camera_records(_pages(spark, root, "site")).unionByName(speed_camera_records(_definitions(spark, root)))
    folder = folder or run_path(spark, "camera-history")
    write_edition(merged_periods(records, ["feed", "location_code"], CAMERA_STATE), folder)
    return spark.read.parquet(newest_edition(spark, folder))


def load_cam_locations(spark: SparkSession, root: str) -> DataFrame:
    """The camera dimension with coordinates and activity dates."""
    return camera_dimension(spark, root)


def camera_codes(spark: SparkSession, root: str) -> DataFrame:
    """Location codes of all cameras that the dimension holds, whatever their activity."""
    spans = spark.createDataFrame([], "location_code string, first_day date, last_day date")
    rows = signal_camera_rows(spark, root, spans).unionByName(speed_camera_rows(spark, root, spans))
    return rows.select("location_code").distinct()


def orphan_locations(spark: SparkSession, root: str) -> DataFrame:
    """Fact location codes missing from the camera dimension (exact text)."""
    lines = {"violations": violation_load(spark, root).lines, "traffic": traffic_load(spark, root).lines}
    return orphans(lines, camera_codes(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose non-null location or category has no dimension row."""
    violations, traffic = load_violations(spark, root), load_traffic_counts(spark, root)
    return foreign_key_failures(
        [
            ("violations", "location_code", violations),
            ("traffic_counts", "location_code", traffic),
            ("amber_time_rejects", "location_code", load_amber_rejects(spark, root)),
            ("violations", "violation_cat", violations),
        ],
        {"location_code": camera_codes(spark, root), "violation_cat": category_seed(spark)},
    )
