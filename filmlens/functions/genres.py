"""Genre names, ids and the genre list columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlens.functions.text import strip_ws

HORROR = 27
TV_MOVIE = 10770

# Catalogue genre ids and their names (the id table, TV Movie included).
GENRE_NAMES: dict[int, str] = {
    28: "Action", 12: "Adventure", 16: "Animation", 35: "Comedy", 80: "Crime",
    99: "Documentary", 18: "Drama", 10751: "Family", 14: "Fantasy", 36: "History",
    27: "Horror", 10402: "Music", 9648: "Mystery", 10749: "Romance",
    878: "Science Fiction", 53: "Thriller", 10752: "War", 37: "Western",
    10770: "TV Movie",
}

# IMDb / RT genre labels and the catalogue id each maps to; matched whole, any case.
LABEL_IDS: dict[str, int] = {
    "Action": 28, "Adventure": 12, "Animation": 16, "Comedy": 35, "Crime": 80,
    "Documentary": 99, "Drama": 18, "Family": 10751, "Fantasy": 14, "History": 36,
    "Horror": 27, "Music": 10402, "Mystery": 9648, "Romance": 10749, "Sci-Fi": 878,
    "Thriller": 53, "War": 10752, "Western": 37,
}

GENRE_STRUCT = "array<struct<id:int,name:string>>"


def _label_map() -> Column:
    pairs = []
    for label, gid in LABEL_IDS.items():
        pairs += [F.lit(label.lower()),
                  F.struct(F.lit(gid).cast("int").alias("id"),
                           F.lit(GENRE_NAMES[gid]).alias("name"))]
    return F.create_map(*pairs)


def _id_name_map(exclude: tuple[int, ...] = ()) -> Column:
    pairs = []
    for gid, name in GENRE_NAMES.items():
        if gid not in exclude:
            pairs += [F.lit(str(gid)), F.lit(name)]
    return F.create_map(*pairs)


def label_tokens(c: Column) -> Column:
    """Comma list split into tokens, each trimmed of white space, then of double quotes.

    NULL gives an empty array.
    """
    parts = F.split(F.coalesce(c, F.lit("")), ",")
    return F.transform(parts, lambda t: F.regexp_replace(strip_ws(t), r'^"+|"+$', ""))


def map_genre_labels(c: Column) -> Column:
    """Map a comma list of genre labels to ``{id, name}`` entries.

    Token order and repeats survive; unknown tokens (and NULL, blank or '\\N'
    values) are dropped.
    """
    lookup = _label_map()
    mapped = F.transform(label_tokens(c), lambda t: F.try_element_at(lookup, F.lower(t)))
    return F.filter(mapped, lambda x: x.isNotNull())


def label_is_known(token: Column) -> Column:
    """True when a trimmed label token is one of the mapped genre names, any case."""
    return F.lower(token).isin([k.lower() for k in LABEL_IDS])


def holds_genre(genres: Column, genre_id: int = HORROR) -> Column:
    """True when a ``{id, name}`` array holds the genre (an empty array is false)."""
    return F.coalesce(F.exists(genres, lambda g: g["id"] == genre_id), F.lit(False))


def id_tokens(c: Column) -> Column:
    """Pipe list of genre ids split into tokens trimmed of spaces."""
    return F.transform(F.split(F.coalesce(c, F.lit("")), "[|]"), lambda t: F.trim(t))


def genre_name_of_token(token: Column, exclude: tuple[int, ...] = (TV_MOVIE,)) -> Column:
    """Genre name of an id token, NULL when unknown or excluded."""
    return F.try_element_at(_id_name_map(exclude), token)


def genres_text(c: Column) -> Column:
    """Genre array as text for delimited exports: [{'id': 27, 'name': 'Horror'}, {'id': 53, 'name': 'Thriller'}]."""
    entries = F.transform(c, lambda g: F.concat(F.lit("{'id': "), g["id"].cast("string"), F.lit(", 'name': '"), g["name"], F.lit("'}")))
    return F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))
