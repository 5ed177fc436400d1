"""De-identified demands: tokens, derived columns, and a secret that stays out of plans and the event log."""

import datetime as dt
import hashlib
import hmac
import os
import subprocess
import sys
import tempfile
from pathlib import Path

from tallyhouse.plans import deidentify as DE
from tallyhouse.schemas import ANALYTICS_DEIDENTIFIED, DEMANDS_UPLOADED

SECRET = b"made-up secret of this test"


def demand(document, client, uploaded, archived):
    row = {"precedentDocumentId": document, "matterClientId": client, "demandUploadedDate": uploaded, "demandArchivedDate": archived, "sendingFirm": "Acme", "clientName": "Made-up Name"}
    return tuple(row.get(f) for f in DEMANDS_UPLOADED.fieldNames())


def test_tokens_and_days(spark):
    day = dt.datetime(2023, 12, 31, 12)
    rows = [demand("a", "a", day, day + dt.timedelta(hours=47)), demand("b", "a", day, day - dt.timedelta(hours=47)), demand(None, "", day, None), demand("a", None, day, day)]
    found = DE.deidentified(spark.createDataFrame(rows, DEMANDS_UPLOADED), SECRET)
    assert found.columns == ANALYTICS_DEIDENTIFIED.schema.fieldNames()
    a, b, c, d = found.collect()
    assert a.documentToken == d.documentToken == hmac.new(SECRET, b"document\0a", hashlib.sha256).hexdigest()
    assert a.clientToken == b.clientToken and len({a.documentToken, b.documentToken, a.clientToken, c.clientToken}) == 4
    assert c.documentToken is None and d.clientToken is None
    assert [r.daysToArchive for r in (a, b, c, d)] == [1, -1, None, 0]
    assert (a.uploadedYear, a.archivedYear, c.archivedYear) == (2023, 2024, 2023 if c.archivedYear else None)
    again = lambda: DE.deidentified(spark.createDataFrame(rows, DEMANDS_UPLOADED)).first().documentToken
    assert again() != again()


def test_secret_is_in_no_plan_or_log(small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = f"""
from tallyhouse import jobs
from tallyhouse.session import local_session
spark = local_session("deidentify", spark__eventLog__enabled="true", spark__eventLog__compress="false", spark__eventLog__dir="file://{folder}", spark__tallyhouse__warehouse__dir="{folder}/warehouse")
found = jobs.deidentify_demands(spark, {small!r})
assert found.count()
found.explain("extended")
spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TALLYHOUSE_DEIDENTIFY_SECRET": SECRET.decode(), "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    written = [path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()] + [done.stdout, done.stderr]
    assert any(b"token(precedentDocumentId" in x for x in written)
    forms = [SECRET, SECRET.hex().encode(), __import__("base64").b64encode(SECRET)]
    assert not any(form in x for form in forms for x in written)
