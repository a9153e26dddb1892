"""Data model: table schemas, column rules, references and the table bundle."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# Stored tables, parents before children.
STORED_TABLES = ("halls", "seat_rows", "shows", "seats", "patrons", "tickets")

SCHEMAS: dict[str, T.StructType] = {
    "halls": T.StructType([
        T.StructField("hall_id", T.LongType()),
        T.StructField("hall_name", T.StringType()),
    ]),
    "seat_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("row_nr", T.ByteType()),
        T.StructField("seats_count", T.ByteType()),
        T.StructField("seat_price", T.DecimalType(5, 2)),
    ]),
    "seats": T.StructType([
        T.StructField("seat_id", T.LongType()),
        T.StructField("seat_number", T.ShortType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("hall_id", T.LongType()),
    ]),
    "shows": T.StructType([
        T.StructField("show_id", T.LongType()),
        T.StructField("show_name", T.StringType()),
        T.StructField("show_date", T.DateType()),
        T.StructField("beginning", T.IntegerType()),
        T.StructField("ending", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("breaks", T.ByteType()),
        T.StructField("hall_id", T.LongType()),
    ]),
    "patrons": T.StructType([
        T.StructField("client_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("age", T.ShortType()),
        T.StructField("email", T.StringType()),
    ]),
    "tickets": T.StructType([
        T.StructField("ticket_id", T.LongType()),
        T.StructField("seat_id", T.LongType()),
        T.StructField("show_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
    ]),
    "ticket_requests": T.StructType([
        T.StructField("request_seq", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("show_id", T.LongType()),
        T.StructField("seat_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "booking_requests": T.StructType([
        T.StructField("request_seq", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("client_surname", T.StringType()),
        T.StructField("client_email", T.StringType()),
        T.StructField("show_name", T.StringType()),
        T.StructField("show_date", T.DateType()),
        T.StructField("seat_number", T.IntegerType()),
    ]),
    "registrations": T.StructType([
        T.StructField("request_seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("email", T.StringType()),
    ]),
    "logs": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("action_time", T.TimestampNTZType()),
    ]),
    "row_prices": T.StructType([
        T.StructField("price_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("seat_price", T.DecimalType(5, 2)),
        T.StructField("valid_from", T.TimestampNTZType()),
    ]),
    "ticket_sales": T.StructType([
        T.StructField("ticket_id", T.LongType()),
        T.StructField("sold_at", T.TimestampNTZType()),
    ]),
}

# Times of day, kept in seconds since midnight; exports may spell them as text such as 18:00.
CLOCK_COLUMNS = ("beginning", "ending")

# The primary key of each table is its first column.
PRIMARY_KEY = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# (child table, child column, parent table); every reference cascades.
REFERENCES = (
    ("shows", "hall_id", "halls"),
    ("seats", "hall_id", "halls"),
    ("seats", "row_id", "seat_rows"),
    ("tickets", "show_id", "shows"),
    ("tickets", "seat_id", "seats"),
    ("tickets", "client_id", "patrons"),
)

# Longest allowed text, in characters.
MAX_LENGTH = {
    ("halls", "hall_name"): 40,
    ("shows", "show_name"): 70,
    ("shows", "author"): 70,
    ("shows", "director"): 70,
    ("patrons", "name"): 20,
    ("patrons", "surname"): 30,
    ("patrons", "email"): 40,
}

# Inclusive value ranges of unsigned-byte columns.
VALUE_RANGE = {
    ("patrons", "age"): (0, 255),
    ("seats", "seat_number"): (0, 255),
}

# Tables whose rows may repeat; repeated rows with one key are copies.
TABLES_WITH_COPIES = ("patrons", "tickets")


@dataclass(frozen=True)
class Venue:
    """The six stored tables of one venue database."""

    halls: DataFrame
    seat_rows: DataFrame
    seats: DataFrame
    shows: DataFrame
    patrons: DataFrame
    tickets: DataFrame
    #: True when repeated copies of patron and ticket rows were already removed.
    copies_removed: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Venue":
        return replace(self, **{name: df})

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "copies_removed"}

    def patron_rows(self, *columns: Column | str) -> DataFrame:
        """client_id and ``columns`` of each patron, repeated copies of a row counted once."""
        return self.without_copies(self.patrons.select("client_id", *columns))

    def ticket_rows(self, *columns: Column | str) -> DataFrame:
        """ticket_id and ``columns`` of each ticket, repeated copies of a row counted once."""
        return self.without_copies(self.tickets.select("ticket_id", *columns))

    def without_copies(self, rows: DataFrame) -> DataFrame:
        """``rows`` selected from patrons or tickets with their key, each once.

        Copies agree in every column, so whole selected rows are compared: filters
        still reach the scan, and a later join on one column is dealt out anew, which
        lets Spark split a hot key.
        """
        return rows if self.copies_removed else rows.distinct()

    def snapshot(self, location: str) -> "Venue":
        """The six tables written once under ``location`` (a new folder), copies removed.

        Jobs that run many plans over the same tables use this so that every
        plan sees one input state and the de-duplicating shuffles run once.
        The copy is Parquet, so later reads keep column pruning, filter
        pushdown and size statistics.
        """
        import os

        spark = self.halls.sparkSession
        tables = {**self.tables(), "patrons": self.without_copies(self.patrons),
                  "tickets": self.without_copies(self.tickets)}
        frozen = {}
        for name, df in tables.items():
            path = os.path.join(location, name)
            df.write.mode("errorifexists").parquet(path)
            frozen[name] = spark.read.parquet(path)
        return Venue(**frozen, copies_removed=True)


def empty_frame(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])
