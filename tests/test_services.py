import base64
import time
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from ganttry.jobs.services import extract_service
from ganttry.operators.service_tables import fetch_tables, diff_latest_pulls
from ganttry.sources.service import HttpService, RecordedService, http_get
from ganttry.sources.tables import load
from tests.support import make_df, local, get_physical_plan, rows

# Dummy URL and credentials, used only for testing.
BASE_URL = "https://service.invalid/api"
USER = "made-up-user"
PASSWORD = "made-up-password"


def test_http_extract_sends_one_rate_limited_request_per_table(spark, tmp_path, output):
    log_path = str(tmp_path / "requests.log")
    token = base64.b64encode(f"{USER}:{PASSWORD}".encode()).decode()
    bodies = {
        f"{BASE_URL}/": '"name":"Risks","name":"Risks","name":"Down","name":"Odd","name":"a-b"',
        f"{BASE_URL}/Risks/": '{"value":[{"id":1,"t":"x"},{"id":2,"o":"y"}]}',
        f"{BASE_URL}/Odd/": "<html>",
    }

    def fake_transport(url, headers):
        with open(log_path, "a") as log_file:
            print(time.time(), url, file=log_file)
        if headers != {"Authorization": f"Basic {token}"} or url not in bodies:
            raise OSError(url)
        return bodies[url]

    service = HttpService(
        spark, {"north": BASE_URL}, USER, PASSWORD, 0.1, 1, fake_transport
    )
    release = extract_service(service, output)

    csv_path = Path(local(release.part_path("csv")), "north", "Risks.csv")
    assert csv_path.read_text() == ",id,t,o\n0,1,x,\n1,2,,y\n"
    failures = rows(release.table("failures"), "table_name", "outcome")
    assert failures == [("Down", "no_answer"), ("Odd", "bad_body")]
    times, urls = zip(*map(str.split, Path(log_path).read_text().splitlines()))
    assert sorted(urls) == sorted([*bodies, f"{BASE_URL}/Down/"])
    assert all(
        float(later) - float(earlier) >= 0.1 for earlier, later in zip(times, times[1:])
    )
    output_bytes = b"".join(
        path.read_bytes() for path in Path(output).rglob("*") if path.is_file()
    )
    for secret in (BASE_URL, USER, PASSWORD, token):
        assert secret.encode() not in output_bytes and secret not in repr(service)


def test_default_transport_decodes_response_body(tmp_path):
    (tmp_path / "body").write_text("위험", encoding="utf-8")
    assert http_get((tmp_path / "body").as_uri(), {}) == "위험"


def test_extract_and_diff_preserve_numeric_precision(spark, output):
    def make_response(day, first_value, second_value):
        body = (
            f'{{"value":[{{"Id":1,"n":{first_value}}},{{"Id":2,"n":{second_value}}}]}}'
        )
        return day, "north", "T/", datetime(2024, 1, day), 200, body

    catalog_response = 0, "north", "", datetime(2024, 1, 1), 200, '"name":"T"'
    pulls = make_response(1, "12345678901234567.88", "10e399"), make_response(
        2, "12345678901234567.89", "1e400"
    )
    responses_df = make_df(spark, "service_responses", [catalog_response, *pulls])
    assert rows(diff_latest_pulls(responses_df), "record_id", "change_kind") == [
        (1, "changed")
    ]
    extracted = rows(
        extract_service(RecordedService(responses_df), output).table("rows"), "cells"
    )
    assert [Decimal(cells[1]) for (cells,) in extracted] == [
        Decimal("12345678901234567.89"),
        10**400,
    ]


def test_fetching_one_table_pushes_down_path_filter(spark, odd_folder):
    df = fetch_tables(
        RecordedService(load(spark, odd_folder, "service_responses")), "Risks"
    )
    filters = [line for line in get_physical_plan(df).splitlines() if "Filter" in line]
    assert any("http_status" in line and "= Risks/" in line for line in filters)
