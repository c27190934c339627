"""Feeds of changing shape, over made-up records."""

from __future__ import annotations

import datetime as dt

import pytest

from ratewise.sources import feeds


def _load(spark, scratch, *lines):
    path = f"{scratch}/feed"
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    return feeds.rates_from_records(feeds.read_records(spark, path))


@pytest.mark.parametrize("line", [
    '{"batch_id":1,"code":"AAA","currency_name":"a","date":"2024-01-02","rate":1}',
    '{"batch_id":1,"symbol":"AAA","currency_name":"a","date":"2024-02-30","rate":1}',
    '{"batch_id":1,"symbol":"AAA","currency_name":"a","date":"2024-01-02","rate":"one"}',
    '{"batch_id":1,"symbol":"AAA",', "[1]"])
def test_a_record_that_cannot_be_read_stops_the_load(spark, scratch, line):
    good = '{"batch_id":1,"symbol":"AAA","currency_name":"a","date":"2024-01-02","rate":1}'
    with pytest.raises(Exception):
        _load(spark, scratch, good, line).collect()
