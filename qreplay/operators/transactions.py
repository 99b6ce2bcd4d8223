"""Transactions of the logged sessions, which a replay without BEGIN and COMMIT loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import code_only
from qreplay.operators.ordinal import latest_before, running_totals
from qreplay.schemas import SESSION_KEY

# The word that begins a piece between semicolons, if it opens or closes a transaction.
_CONTROL = (
    r"(?i)(?:\A|;)\s*(BEGIN|START\s+TRANSACTION|COMMIT|END|ABORT|ROLLBACK(?!(?:\s+(?:WORK|TRANSACTION))?\s+TO(?![\p{L}\p{N}_])))"
    r"(?![\p{L}\p{N}_])"
)


def transaction_controls(text) -> Column:
    """What a text does to transactions, in order: ``open``, ``commit`` or ``rollback``."""
    words = F.regexp_extract_all(code_only(text), F.lit(_CONTROL), 1)
    return F.transform(
        words,
        lambda word: F.when(F.upper(word).isin("COMMIT", "END"), "commit")
        .when(F.upper(word).isin("ABORT", "ROLLBACK"), "rollback").otherwise("open"),
    )


def logged_transactions(log: DataFrame) -> DataFrame:
    """One row for each transaction that a session opened with BEGIN.

    Gives its number in the session, the commands that opened and closed it,
    how many commands it spans and how many of them failed, and how it ended:
    ``commit``, ``rollback``, or NULL if the session ended first.

    A transaction is open exactly while the last control word was an opening
    one.  So each command only needs the last control word before it, and a
    session of any length is split over many tasks.
    """
    commands = (
        log.select(
            *SESSION_KEY, F.expr("try_cast(substr(gp_command_count, 4) AS int)").alias("command_no"),
            "debug_query_string", (F.col("event_severity") == "ERROR").cast("int").alias("failed"),
        )
        .dropna(subset=[*SESSION_KEY, "command_no"])
        .groupBy(*SESSION_KEY, "command_no")
        .agg(F.max("debug_query_string").alias("text"), F.coalesce(F.max("failed"), F.lit(0)).alias("failed"))
        .withColumn("controls", F.coalesce(transaction_controls("text"), F.array().cast("array<string>")))
        .drop("text")
        .withColumn("last_control", F.try_element_at("controls", F.lit(-1)))
    )
    known = latest_before(commands, SESSION_KEY, "command_no", "last_control", "control")
    # Opening an open transaction, or closing none, changes nothing.
    changes = F.filter(
        F.transform("controls", lambda c, i: F.struct(
            c.alias("control"),
            (F.coalesce(F.when(i == 0, F.col("control")).otherwise(F.get("controls", i - 1)), F.lit("")) == "open").alias("was_open"),
        )),
        lambda c: (c["control"] == "open") != c["was_open"],
    )
    numbered = running_totals(
        known.withColumn("changes", changes), SESSION_KEY, "command_no",
        {"through": F.size("changes"), "commands": F.lit(1), "errors": F.col("failed")},
    )
    steps = numbered.select(
        *SESSION_KEY, "command_no", "commands", "errors", "failed",
        (F.col("through") - F.size("changes")).alias("earlier"), F.posexplode("changes").alias("place", "change"),
    )
    # Openings and closings alternate, so two of them in a row make a transaction.
    opens = F.col("change.control") == "open"
    spans = steps.groupBy(*SESSION_KEY, F.floor((F.col("earlier") + F.col("place")) / 2 + 1).alias("transaction_no")).agg(
        F.max(F.when(opens, F.struct("command_no", "commands", (F.col("errors") - F.col("failed")).alias("errors")))).alias("opened"),
        F.max(F.when(~opens, F.struct("command_no", "commands", "errors", F.col("change.control").alias("ended")))).alias("closed"),
    )
    ends = commands.groupBy(*SESSION_KEY).agg(
        F.max("command_no").alias("command_no"), F.count("*").alias("commands"), F.sum("failed").alias("errors")
    )
    end = {c: F.coalesce(f"closed.{c}", c) for c in ("command_no", "commands", "errors")}
    return spans.join(ends, SESSION_KEY).select(
        *SESSION_KEY, "transaction_no", F.col("opened.command_no").alias("first_command"), end["command_no"].alias("last_command"),
        (end["commands"] - F.col("opened.commands") + 1).alias("commands"), (end["errors"] - F.col("opened.errors")).alias("errors"),
        F.col("closed.ended").alias("ended"),
    )
