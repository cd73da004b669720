"""Exact line-by-line state machines, run in parallel over buckets of lines.

Some framings cannot be written as a prefix sum: the state after a line
depends on the state before it in a way that resets (a record ends once it
holds enough tabs; a quoted literal or a COPY block stays open across lines).
Such a reader is a finite state machine over the lines of a file.  It runs in
three passes, none of which holds more than one bucket of lines in a task:

1. for every bucket of consecutive lines, run the machine once from each
   possible entry state and keep the exit state (``applyInPandas`` per
   bucket);
2. per file, chain the bucket summaries in order to find each bucket's true
   entry state -- these summaries are a few rows per bucket;
3. run each bucket again from its true entry state and emit per-line output.

The machine itself is a small Python function; Spark partitions, shuffles and
orders the work.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


Step = Callable[[object, dict], tuple[object, dict]]
Advance = Callable[[set, dict], dict]


MACHINE_BUCKET_LINES = 1 << 14


def run_machine(df: DataFrame, group: list[str], order: str, inputs: list[str],
                states: Iterable, initial, step: Step, out_schema: T.StructType,
                bucket_size: int = MACHINE_BUCKET_LINES, advance: Advance | None = None) -> DataFrame:
    """Run ``step`` over each group's rows in ``order`` and add its per-row output.

    ``states`` lists every state a bucket can be entered in (JSON-serialisable
    values); ``step(state, row) -> (next_state, output)`` where ``row`` maps
    ``inputs`` to values and ``output`` maps ``out_schema`` names to values.
    ``advance(states, row)`` may give, for those of several states that the row
    changes, the same next state as ``step``.  The first pass takes every line
    in all states, so it gains much from an ``advance`` that is cheap where they stay.
    Returns ``group + [order] + out_schema`` columns.
    """
    states = list(states)
    enc = json.dumps
    move = advance or (lambda live, row: {s: after for s in live if (after := step(s, row)[0]) != s})
    b = "_fsm_bucket"
    x = df.select(*group, order, *inputs).withColumn(
        b, F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))
    keys = [*group, b]

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        # Run all entry states side by side; once two of them reach the same
        # state they stay together, so each line is stepped once per distinct
        # current state -- usually one or two after the first statement.
        pdf = pdf.sort_values(order)
        rows = pdf[inputs].to_dict("records")
        current = {s0: s0 for s0 in states}
        live = set(states)
        for r in rows:
            if moved := move(live, r):
                current = {e: moved.get(c, c) for e, c in current.items()}
                live = set(current.values())
        head = {k: pdf[k].iloc[0] for k in keys}
        out = [{**head, "entry": enc(s0), "exit": enc(s)} for s0, s in current.items()]
        return pd.DataFrame(out, columns=[*keys, "entry", "exit"])

    key_fields = [f for f in x.schema.fields if f.name in keys]
    sum_schema = T.StructType([*key_fields, T.StructField("entry", T.StringType()),
                               T.StructField("exit", T.StringType())])
    summary = x.groupBy(*keys).applyInPandas(summarise, sum_schema)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {}
        for r in pdf[[b, "entry", "exit"]].to_dict("records"):
            table.setdefault(r[b], {})[r["entry"]] = r["exit"]
        s = enc(initial)
        out = []
        for bucket in sorted(table):
            out.append({**{k: pdf[k].iloc[0] for k in group}, b: bucket, "state_in": s})
            s = table[bucket][s]
        return pd.DataFrame(out, columns=[*group, b, "state_in"])

    group_fields = [f for f in x.schema.fields if f.name in group]
    in_schema = T.StructType([*group_fields, T.StructField(b, T.LongType()),
                              T.StructField("state_in", T.StringType())])
    entries = summary.groupBy(*group).applyInPandas(chain, in_schema)

    out_names = [f.name for f in out_schema.fields]
    order_field = next(f for f in x.schema.fields if f.name == order)

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        s = json.loads(pdf["state_in"].iloc[0])
        s = _restore(s)
        out = {name: [] for name in out_names}
        for r in pdf[inputs].to_dict("records"):
            s, o = step(s, r)
            for name, values in out.items():
                values.append(o[name])
        return pd.DataFrame({**{k: pdf[k].array for k in [*group, order]}, **out}, columns=[*group, order, *out_names])

    result_schema = T.StructType([*group_fields, order_field, *out_schema.fields])
    return (x.join(entries, keys, "inner")
            .groupBy(*keys).applyInPandas(emit, result_schema))


def _restore(state):
    """JSON turns tuples into lists; machines use tuples for composite states."""
    if isinstance(state, list):
        return tuple(_restore(s) for s in state)
    return state
