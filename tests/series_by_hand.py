"""Streaks worked out series by series in plain Python, to hold the Spark plans against."""

from __future__ import annotations

import collections
import itertools
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb

LEAST_RISES = 3


def observations(folder: str) -> dict[str | None, list[tuple]]:
    """(date, rate) of each currency; dates and rates typed, in order, missing ones last."""
    rows = duckdb.sql(f"""SELECT currency, CAST(substr(trim(date), 1, 10) AS DATE), CAST(exchange_rate AS DECIMAL(20, 10))
        FROM '{folder}/forex.parquet'""").fetchall()
    series = collections.defaultdict(list)
    for symbol, date, rate in rows:
        series[symbol].append((date, rate))
    return {s: sorted(r, key=lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or 0)) for s, r in series.items()}


def rounded(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def streaks(series: dict[str | None, list[tuple]]) -> list[tuple]:
    """(currency, days after the first rise, gain in percent) of every run of at least three rises.

    Equal observations count once if they moved alike. A run ends where a rate
    doesn't rise. Whatever else was observed on a day of the run belongs to it.
    """
    found = []
    for symbol, rows in series.items():
        moves = []
        for before, (date, rate) in zip([(None, None), *rows], rows):
            rose = None if rate is None or before[1] is None else rate > before[1]
            moves.append((date, rate, rose))
        order = {None: 0, True: 1, False: 2}
        moves = sorted(set(moves), key=lambda m: (m[0] is None, m[0] or 0, m[1] is None, m[1] or 0, order[m[2]]))
        run_of: dict[int, int] = {}  # position of a later rise -> number of its run
        lengths = [(rising, len(list(part))) for rising, part in itertools.groupby(m[2] is True for m in moves)]
        at = 0
        for number, (rising, length) in enumerate(lengths):
            if rising and length >= LEAST_RISES:
                run_of.update({i: number for i in range(at + 1, at + length)})
            at += length
        # Each other row opens a new stretch, and a day belongs to the last stretch opened on it.
        stretch, last_of_day, opened = [], {}, 0
        for i, (date, _, _) in enumerate(moves):
            opened += i not in run_of
            last_of_day[date] = opened
        kept = collections.defaultdict(set)
        for i, (date, rate, rose) in enumerate(moves):
            first = rose is True and (i == 0 or moves[i - 1][2] is not True)
            kept[last_of_day[date]].add((date, rate, i in run_of or i + 1 in run_of and first, None if rose is None else first))
        for stretch in kept.values():
            if len(stretch) > 1:
                rates = [r for _, r, _, _ in stretch if r is not None]
                with localcontext(prec=60):
                    gain = rounded((max(rates) - min(rates)) / min(rates) * 100, 13) if rates else None
                found.append((symbol, len(stretch) - 1, gain))
    return found


def ranks(values: dict) -> dict:
    """Rank of each key by value, largest first, missing ones before all, gaps after ties."""
    ordered = sorted(values.values(), key=lambda v: (v is not None, -(v or 0)))
    return {k: ordered.index(v) + 1 for k, v in values.items()}
