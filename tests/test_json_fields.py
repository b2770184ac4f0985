"""Field reading rules on made-up status and document payloads."""

import tempfile

import pytest

from helpers import write_topics
from ledgerflow.plans import status


@pytest.fixture(scope="module")
def status_dir(spark):
    # Made-up status records covering the coercion cases.
    vals = [
        '{"PAYMENT_ID":"P1","UPDATE_TIME":12,"STATUS":"OK","REASON_CODE":"00"}',
        '{"PAYMENT_ID":" p1 ","UPDATE_TIME":"12","STATUS":null,"REASON_CODE":7}',
        '{"PAYMENT_ID":12,"UPDATE_TIME":"+7","STATUS":{"a":1},"REASON_CODE":[1]}',
        '{"PAYMENT_ID":"P2","UPDATE_TIME":" 12","STATUS":"a\\"b","REASON_CODE":""}',
        '{"PAYMENT_ID":"P2","UPDATE_TIME":12.9,"STATUS":"x","REASON_CODE":"r"}',
        '{"PAYMENT_ID":"P2","UPDATE_TIME":true,"STATUS":"x","REASON_CODE":"r"}',
        '{"PAYMENT_ID":"P2","UPDATE_TIME":"x","STATUS":"x","REASON_CODE":"r"}',
        '{"PAYMENT_ID":"P2","UPDATE_TIME":null,"STATUS":"x","REASON_CODE":"r"}',
        '{"PAYMENT_ID":"P2","UPDATE_TIME":{"b":1},"STATUS":"x","REASON_CODE":"r"}',
        '{"PAYMENT_ID":"P2","STATUS":"x","REASON_CODE":"r"}',
        "{'PAYMENT_ID':'P3'}",
        '{"PAYMENT_ID":"P3"} trailing',
        '{"PAYMENT_ID":"P3"',
        "",
        None,
        "[1,2]",
        '{"PAYMENT_ID":"A","PAYMENT_ID":"B","UPDATE_TIME":"1772409753936.7","STATUS":"s","REASON_CODE":"r"}',
    ]
    recs = [("k", v, 0, i, 1_000_000 + i) for i, v in enumerate(vals)]
    recs.append(recs[0])  # a redelivered copy of the first record
    return write_topics(spark, tempfile.mkdtemp(prefix="status-"), {"status_msgs": recs})


def by_offset(df, col):
    return {r["offset"]: r[col] for r in df.collect()}


def test_field_texts(spark, status_dir):
    got = status.status_json_fields(spark, status_dir)
    pid, st, rc = by_offset(got, "payment_id"), by_offset(got, "status"), by_offset(got, "reason_code")
    assert pid[0] == "P1" and pid[1] == " p1 " and pid[2] == "12"
    assert st[1] == "null" and st[2] == "" and st[3] == 'a"b'
    assert rc[1] == "7" and rc[2] == "" and rc[3] == ""
    assert pid[16] == "B", "a repeated member counts by its last occurrence"
    assert set(pid) == {0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 16}, "only strict JSON objects"
    assert got.count() == len(pid), "copies of a record count once"


def test_lenient_update_time(spark, status_dir):
    t = by_offset(status.update_time_lenient(spark, status_dir), "update_time")
    assert t == {0: 12, 1: 12, 2: 7, 3: 12, 4: 12, 5: 1, 6: 0, 7: 0, 8: 0, 16: 1772409753936}


def test_event_text_is_raw(spark, status_dir):
    t = by_offset(status.status_event_text(spark, status_dir), "event_text")
    assert t[0] == '{ "STATUS":"OK", "REASON_CODE":"00"}'
    assert t[3] == '{ "STATUS":"a"b", "REASON_CODE":""}'


def test_quarantine_reasons(spark, status_dir):
    r = by_offset(status.malformed_status_report(status.status_topic(spark, status_dir)), "reason")
    assert r == {9: "missing:UPDATE_TIME", 10: "not_json", 11: "not_json", 12: "not_json", 13: "not_json",
                 14: "null_value", 15: "not_object"}


def test_rekey(spark, status_dir):
    k = by_offset(status.rekey_status_by_payment(spark, status_dir), "new_key")
    assert k[10] == "" and k[13] == "" and 14 not in k and 15 not in k and k[2] == "12"


@pytest.fixture(scope="module")
def doc_dir(spark):
    base = {"TO_LAST_NM": "a", "TO_FRST_NM": "b", "FR_FRST_NM": "c", "FR_LAST_NM": "d", "PDS_TRANS_ID": "X"}
    import json

    def doc(**bal):
        return json.dumps({**base, **bal})

    vals = [
        doc(FR_ACC_BAL=12, TO_CURR_BAL="+7"),
        doc(FR_ACC_BAL=" 12", TO_CURR_BAL=1),
        doc(FR_ACC_BAL=12.9, TO_CURR_BAL=1),
        doc(FR_ACC_BAL=100.0, TO_CURR_BAL=1),
        doc(FR_ACC_BAL=2147483648, TO_CURR_BAL=1),
        doc(FR_ACC_BAL=True, TO_CURR_BAL=1),
        doc(FR_ACC_BAL=None, TO_CURR_BAL=1),
        doc(FR_ACC_BAL={"b": 1}, TO_CURR_BAL=[1]),
        json.dumps(base),
        '{"id":1 , "data":null, "data2":"", "l":[], "o":{}, "s":" ", "n":{"x":null}}',
        None,
        "[]",
    ]
    recs = [("k", v, 1, i, 5_000 + i) for i, v in enumerate(vals)]
    return write_topics(spark, tempfile.mkdtemp(prefix="docs-"), {"doc_msgs": recs})
