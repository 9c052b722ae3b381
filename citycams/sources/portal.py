"""Signal-feed portal pages: site detail, location selector and deployments.

Pages are parsed with regular expressions over three fixed layouts; a page
that does not match gives nulls rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycams.functions.dates import SLASH_TIMESTAMP, parse_timestamp
from citycams.functions.text import blank_to_null, split_location_label, trim_ws

NO_LOCATION = "No location exists with the selected ID!"

# The site-detail paragraph: each labelled value runs to the next gap of two
# or more spaces.
SITE_PATTERN = (
    r"Site Code: ?([0-9]*) {2,}(.*?) {2,}Jurisdiction: ?(\S?) {2,}Date Created: ?(.*?) {2,}"
    r"Created By: ?(.*?) {2,}Effective Date: ?(.*?) {2,}Speed Limit: ?([0-9]*) {2,}Status: ?(\w*)"
)
SITE_FIELDS = (
    "site_code",
    "location",
    "jurisdiction",
    "date_created",
    "created_by",
    "effective_date",
    "speed_limit",
    "status",
)


def decode_entities(c: Column) -> Column:
    """HTML text with tags' common entities decoded and NBSP as a space."""
    out = F.regexp_replace(c, r"(?i)&nbsp;|\x{A0}", " ")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def site_fields(pages: DataFrame) -> DataFrame:
    """The nine site fields of each page (all null when the page lacks them)."""
    para = decode_entities(F.regexp_extract("html", r"(?is)<p[^>]*>([^<]*Effective Date[^<]*)</p>", 1))
    matched = para.rlike(SITE_PATTERN) & ~F.col("html").contains(NO_LOCATION)
    fields = [
        F.when(matched, blank_to_null(F.regexp_extract(para, SITE_PATTERN, i + 1))).alias(name)
        for i, name in enumerate(SITE_FIELDS)
    ]
    cam_type = F.when(F.col("html").contains("CityRL"), "RL").when(F.col("html").contains("CityOH"), "OH")
    return pages.select("*", *fields, F.when(matched, cam_type).alias("page_cam_type"))


def selector_options(pages: DataFrame) -> DataFrame:
    """Options of ``select#ComboBox0`` except ``All Locations``, split at ' - '."""
    block = F.regexp_extract("html", r'(?is)<select[^>]*id="ComboBox0"[^>]*>(.*?)</select>', 1)
    options = F.regexp_extract_all(block, F.lit(r"(?is)<option[^>]*>(.*?)</option>"), 1)
    exploded = pages.select("page_id", F.posexplode(options).alias("pos", "text"))
    text = decode_entities(F.col("text"))
    code, rest = split_location_label(text)
    return exploded.where(text != "All Locations").select("page_id", "pos", code.alias("code"), rest.alias("description"))


DETAIL_TABLE = r'(?is)<table(?=[^>]*class="detail")(?=[^>]*border="1")[^>]*>(.*?)</table>'
DEPLOYMENT_CELLS = ("id", "start_time", "end_time", "location", "officer", "equip_type", "issued", "rejected")


def deployment_rows(pages: DataFrame) -> DataFrame:
    """Rows of the first bordered ``detail`` table with exactly 8 data cells.

    Rows without a start or an end are dropped; header rows have no data
    cells.  ``row_pos`` is the row's position among the table's rows (from 0).
    """
    table = F.regexp_extract("html", DETAIL_TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)
    exploded = pages.select("page_id", F.posexplode(rows).alias("row_pos", "tr"))
    cells = F.transform(
        F.regexp_extract_all("tr", F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1),
        lambda td: trim_ws(decode_entities(strip_tags(td))),
    )
    with_cells = exploded.select("page_id", F.col("row_pos").cast("int"), cells.alias("cells"))
    named = with_cells.where(F.size("cells") == len(DEPLOYMENT_CELLS)).select(
        "page_id", "row_pos", *[F.get("cells", i).alias(n) for i, n in enumerate(DEPLOYMENT_CELLS)]
    )
    complete = named.where((F.col("start_time") != "") & (F.col("end_time") != ""))
    return complete.select(
        "page_id",
        "row_pos",
        "id",
        parse_timestamp("start_time", SLASH_TIMESTAMP).alias("start_time"),
        parse_timestamp("end_time", SLASH_TIMESTAMP).alias("end_time"),
        "location",
        "officer",
        "equip_type",
        "issued",
        "rejected",
    )
