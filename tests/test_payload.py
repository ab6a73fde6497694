from __future__ import annotations

import pytest

from sightline.operators import messages as msg

GOOD = (
    '{"geographical_location_oid":1,"video_camera_oid":2,"detection_oid":3,'
    '"item_name":"car","timestamp_detected":1772324185}'
)


# Made-up payloads covering each rejection reason.
CASES = [
    (None, "null_payload"),
    ("", "not_json"),
    ("not json at all", "not_json"),
    ('{"geographical_location_oid":1', "not_json"),
    ("[" + GOOD + "]", "not_json"),
    ('"a string"', "not_json"),
    (GOOD.replace('"item_name":"car"', '"item":"car"'), "missing_field"),
    (GOOD.replace('"item_name":"car"', '"item_name":null'), "missing_field"),
    (GOOD.replace('"detection_oid":3', '"detection_oid":"3"'), "bad_type"),
    (GOOD.replace('"detection_oid":3', '"detection_oid":18446744073709551616'), "bad_type"),
    (GOOD.replace('"detection_oid":3', '"detection_oid":9223372036854775808'), "bad_type"),
    (GOOD.replace('"timestamp_detected":1772324185', '"timestamp_detected":1.5'), "bad_type"),
    (GOOD.replace('"item_name":"car"', '"item_name":7'), "bad_type"),
    (GOOD, "valid"),
    (GOOD[:-1] + ',"confidence":0.8,"bbox":[1,2,3,4]}', "valid"),
    (GOOD[:-1] + ',"note":1,"note":"again"}', "valid"),
    (GOOD.replace('"detection_oid":3', '"detection_oid":"3"')[:-1] + ',"note":1,"note":2}', "bad_type"),
    (GOOD + ',"#end"', "not_json"),
    (GOOD[:-1] + ',"note":1,"note":2},{"#end":0}', "not_json"),
    (GOOD.replace('"', "'"), "not_json"),
    (GOOD + " x", "not_json"),
    (GOOD + GOOD, "not_json"),
    (GOOD + "," + GOOD, "not_json"),
    (GOOD.replace('"detection_oid":3', '"detection_oid":9223372036854775807'), "valid"),
    (GOOD.replace('"detection_oid":3', '"detection_oid":-9223372036854775808'), "valid"),
]


@pytest.mark.parametrize("payload, reason", CASES)
def test_reason(spark, payload, reason):
    df = spark.createDataFrame([(1, payload)], "message_id bigint, payload string")
    row = msg.parse_messages(df).first()
    assert row.reason == reason
    assert row.is_valid == (reason == "valid")
    if reason != "valid":
        assert row.detection_oid is None and row.item_name is None


def test_valid_payload_fields_keep_text_exactly(spark):
    # Made-up payload with non-ASCII and spaced text.
    payload = GOOD.replace('"item_name":"car"', '"item_name":" 自転車 vélo "')
    df = spark.createDataFrame([(1, payload)], "message_id bigint, payload string")
    row = msg.parse_messages(df).first()
    assert (row.geographical_location_oid, row.video_camera_oid, row.detection_oid) == (1, 2, 3)
    assert row.item_name == " 自転車 vélo "
    assert row.timestamp_detected == 1772324185
