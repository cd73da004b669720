"""Declared table schemas.

A ``TableSpec`` fixes a table's columns, their Spark types, the source field
each column comes from, the key and the columns to lay the table out by.
Schemas are declared, never inferred, so that a refreshed source cannot change
a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType = T.StringType()
    source: str | None = None
    nullable: bool = True

    @property
    def source_name(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    indexes: tuple[str, ...] = ()
    volatile: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _cols(text: str) -> tuple[ColumnSpec, ...]:
    """Parse ``"Id int, Name, CreationDate ts"`` into column specs.

    Unmarked columns are text; ``ts`` is a timestamp without time zone;
    ``decimal(p,s)`` is a decimal.  ``Target<-Source`` renames a source field.
    """
    out = []
    for part in _split_top(text):
        bits = part.split()
        name = bits[0]
        source = None
        if "<-" in name:
            name, source = name.split("<-")
        kind = bits[1] if len(bits) > 1 else "string"
        out.append(ColumnSpec(name, _type_of(kind), source))
    return tuple(out)


def _split_top(text: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


def _type_of(kind: str) -> T.DataType:
    kind = kind.lower()
    if kind == "int":
        return T.IntegerType()
    if kind == "bigint":
        return T.LongType()
    if kind == "ts":
        return T.TimestampNTZType()
    if kind.startswith("decimal"):
        p, s = kind[kind.index("(") + 1:kind.index(")")].split(",")
        return T.DecimalType(int(p), int(s))
    if kind == "double":
        return T.DoubleType()
    return T.StringType()


# Q&A site dump: one attribute-XML file per table; Id is every table's key.
QA_TABLES: dict[str, TableSpec] = {
    "users": TableSpec(
        "users",
        _cols("Id int, Reputation int, CreationDate ts, DisplayName, LastAccessDate ts, WebsiteUrl, "
              "Location, AboutMe, Views int, UpVotes int, DownVotes int, ProfileImageUrl, Age int, "
              "AccountId int"),
        key=("Id",),
        indexes=("AccountId", "DisplayName", "UpVotes", "DownVotes", "CreationDate")),
    "posts": TableSpec(
        "posts",
        _cols("Id int, PostTypeId int, AcceptedAnswerId int, ParentId int, CreationDate ts, Score int, "
              "ViewCount int, Body, OwnerUserId int, LastEditorUserId int, LastEditorDisplayName, "
              "LastEditDate ts, LastActivityDate ts, Title, Tags, AnswerCount int, CommentCount int, "
              "FavoriteCount int, ClosedDate ts, CommunityOwnedDate ts"),
        key=("Id",),
        indexes=("PostTypeId", "Score", "CreationDate", "OwnerUserId", "AnswerCount", "CommentCount",
                 "FavoriteCount", "ViewCount", "AcceptedAnswerId", "ParentId")),
    "comments": TableSpec(
        "comments",
        _cols("Id int, PostId int, Score int, Text, CreationDate ts, UserId int"),
        key=("Id",), indexes=("Score", "PostId", "CreationDate", "UserId")),
    "votes": TableSpec(
        "votes",
        _cols("Id int, PostId int, VoteTypeId int, UserId int, CreationDate ts, BountyAmount int"),
        key=("Id",), indexes=("PostId", "VoteTypeId", "CreationDate")),
    "badges": TableSpec(
        "badges", _cols("Id int, UserId int, Name, Date ts"),
        key=("Id",), indexes=("UserId", "Name", "Date")),
    "tags": TableSpec(
        "tags", _cols("Id int, TagName, Count int, ExcerptPostId int, WikiPostId int"),
        key=("Id",), indexes=("Count", "TagName")),
    "postlinks": TableSpec(
        "postlinks", _cols("Id int, CreationDate ts, PostId int, RelatedPostId int, LinkTypeId int"),
        key=("Id",), indexes=("PostId", "RelatedPostId")),
    "posthistory": TableSpec(
        "posthistory",
        _cols("Id int, PostHistoryTypeId int, PostId int, RevisionGUID, CreationDate ts, UserId int, "
              "PostText<-Text"),
        key=("Id",), indexes=("PostHistoryTypeId", "PostId", "RevisionGUID", "CreationDate", "UserId")),
}

# File stems as delivered, in the capitalisation the MySQL export keeps.
QA_FILE_STEMS = ("Users", "Posts", "Comments", "Votes", "Badges", "Tags", "PostLinks", "PostHistory")

# Foreign references of the Q&A schema: (child table, column, parent table).
QA_REFERENCES = (
    ("posts", "OwnerUserId", "users"),
    ("posts", "LastEditorUserId", "users"),
    ("comments", "UserId", "users"),
    ("badges", "UserId", "users"),
    ("votes", "UserId", "users"),
    ("posts", "ParentId", "posts"),
    ("posts", "AcceptedAnswerId", "posts"),
    ("comments", "PostId", "posts"),
    ("votes", "PostId", "posts"),
    ("postlinks", "PostId", "posts"),
    ("postlinks", "RelatedPostId", "posts"),
    ("posthistory", "PostId", "posts"),
)

# Gazetteer: headerless, unquoted TSV.
CITIES = TableSpec(
    "cities",
    _cols("geonameid int, name, asciiname, alternatenames, latitude decimal(11,7), "
          "longitude decimal(11,7), feature_class, feature_code, country_code, cc2, admin1_code, "
          "admin2_code, admin3_code, admin4_code, population int, elevation int, dem int, timezone, "
          "modification_date"),
    key=("geonameid",), indexes=("name", "country_code"))

# Flight routes: headerless CSV with \N as NULL.
AIRPORTS = TableSpec(
    "airports",
    _cols("airport_id int, name, city, country, iata, icao, latitude decimal(11,7), "
          "longitude decimal(11,7), altitude int, timezone decimal(4,2), dst, tz, type, source"),
    key=("airport_id",))
AIRLINES = TableSpec(
    "airlines", _cols("airline_id int, name, alias, iata, icao, callsign, country, active"),
    key=("airline_id",))
ROUTES = TableSpec(
    "routes",
    _cols("airline, airline_id int, source_airport, source_airport_id int, destination_airport, "
          "destination_airport_id int, codeshare, stops int, equipment"))
FLIGHT_TABLES = {"airports.dat": AIRPORTS, "airlines.dat": AIRLINES, "routes.dat": ROUTES}

# Museum collection: ragged CSV with a header, all text.
ARTISTS = TableSpec(
    "artists",
    _cols("constituent_id, display_name, artist_bio, nationality, gender, begin_date, end_date, "
          "wiki_qid, ulan"))
ARTWORKS = TableSpec(
    "artworks",
    _cols("title, artist, constituent_id, artist_bio, nationality, begin_date, end_date, gender, date, "
          "medium, dimensions, credit_line, accession_number, classification, department, "
          "date_acquired, cataloged, object_id, url, image_url, on_view, circumference_cm, depth_cm, "
          "diameter_cm, height_cm, length_cm, weight_kg, width_cm, seat_height_cm, duration_sec"))
MUSEUM_TABLES = {"Artists.csv": ARTISTS, "Artworks.csv": ARTWORKS}

# Bundle files with a declared width that may wrap over several lines.
BUNDLE_WRAPPED_WIDTH = {"productreview": 8}

# Datasets whose sources drift between refreshes; their baselines are floors.
VOLATILE_PREFIXES = ("flights-", "museum-")
VOLATILE_NAMES = ("trips-2025-06",)
FLOOR_FRACTION = 0.95

TRIPS_DATASET = "trips-2025-06"
