"""JSON and HTML of odd shapes: deep nesting, missing end tags, spans, long cells."""

import datetime as dt
import json

import pytest

from boxoffice.functions.htmltables import html_tables
from boxoffice.functions.jsontext import Digits, _read_deep, read_json, write_json
from boxoffice.operators import archive as A
from boxoffice.operators.dimensions import mask_json_text
from boxoffice.operators.inventory import seat_counts
from boxoffice.operators.mail import csv_table

DEPTH = 100_000


def test_json_of_any_depth_is_masked_and_counted():
    # Made-up contact data.
    deep = '{"a":' * DEPTH + '{"email":"ann@example.org","price":1.10,"n":12345678901234567890}' + "}" * DEPTH
    assert mask_json_text(deep) == deep.replace("ann@example.org", "an***rg")
    assert mask_json_text(deep[:-1]) == deep[:-1]
    seats = '{"data":' * DEPTH + '[{"seat_id":1,"available":1},{"seat_id":"1"},{"seat_id":2,"is_free":"true"}]' + "}" * DEPTH
    assert seat_counts(seats) == (2, 2)


def test_own_reader_agrees_with_the_library():
    good = ['{}', ' [ ] ', '{"a":[1,2.50,-0,1e5,{"b":null}],"c":"\\u0041\\n\\"","a":true}', '"x"', "12", "[[],{}]", "[NaN,-Infinity]"]
    for text in good:
        assert _read_deep(text, Digits) == json.loads(text, parse_int=Digits, parse_float=Digits, parse_constant=Digits), text
    for text in ["", "[1,]", "{,}", '{"a"}', '{"a":1,}', "[1 2]", "01", "1.", "]", '{"a":1]', "[1]]", '{1:2}', "tru", '"a', "[,1]"]:
        with pytest.raises(ValueError):
            _read_deep(text, Digits)
        with pytest.raises(ValueError):
            json.loads(text)
    assert write_json(read_json(good[2])) == '{"a":true,"c":"A\\n\\""}'
    assert write_json(read_json('["\\ud800","é"]')) == '["\\ud800","é"]'


def test_archived_documents_are_uniform_and_counted(spark):
    # Made-up contact data.
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(late, '{"b": 1.50, "a": {"phones": ["+7900", 5, null], "name": {"x": "abcd"}}}'),
            (early, '{"a":{"name":{"x":"abcd"},"phones":["+7999",7,false]},"b":1.50}'), (early, "[1]"), (early, "{"), (early, None)]
    landed = spark.createDataFrame(rows, "fetched_at timestamp_ntz, payload string")
    row, = A.archived_documents(landed).collect()
    assert row["payload"] == '{"a":{"name":{"x":"abcd"},"phones":["+79**","***MASKED***","***MASKED***"]},"b":1.50}'
    assert (row["first_seen"], row["last_seen"], row["copies"]) == (early, late, 2)
    assert A.unreadable_documents(landed).count() == 3
    assert A.archive_text('{"first_name":"Ann","last_name":"Ånna"}') == '{"first_name":"***MASKED***","last_name":"Ånn*"}'


def test_archive_and_quarantine_take_documents_that_were_read_before(spark):
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 1), t) for t in ('{"b": 1}', "{", None)], "fetched_at timestamp_ntz, payload string")
    read = A.read_documents(rows)
    for build in (A.archived_documents, A.unreadable_documents):
        again, first = build(read), build(rows)
        assert sorted(again.collect(), key=str) == sorted(first.collect(), key=str)
        assert "Python" not in again._jdf.queryExecution().optimizedPlan().toString()


def test_tables_without_end_tags_and_with_spans():
    assert html_tables("<table><tr><th>a<th>b<tr><td>1<td>2<tr><td>3<td>4") == [[["a", "b"], ["1", "2"], ["3", "4"]]]
    assert html_tables("<table><td>x<td>y<tbody><tr><td>1</table>after") == [[["x", "y"], ["1"]]]
    spans = "<table><tr><td>a<td>b<td>c<tr><td rowspan=2>m<td colspan='2'>n<tr><td>o<td>p<tr><td colspan=x>q</table>"
    assert html_tables(spans) == [[["a", "b", "c"], ["m", "n", "n"], ["m", "o", "p"], ["q"]]]
    assert html_tables("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><tr><td>e") == [[["a", "b"], ["a", "c"], ["a", "d"], ["e"]]]
    assert html_tables("<table><tr><td>1<td>2<td rowspan=2>3<tr></tr></table><table></table>") == [[["1", "2", "3"], ["", "", "3"]]]


def test_csv_with_long_cells_and_old_line_ends():
    long = "x" * 1_000_000
    assert csv_table(f"a;b\r1;{long}\r".encode()) == [["a", "b"], ["1", long]]
    assert csv_table('a,b\r\n"1\r\n2",3\r\n'.encode()) == [["a", "b"], ["1\r\n2", "3"]]
    assert csv_table("город;сумма\nМосква;5".encode("cp1251")) == [["город", "сумма"], ["Москва", "5"]]
    assert csv_table(b"one column") is None
