"""Storage jobs: idempotent raw loads and mart rebuilds, CSV round trips."""

from __future__ import annotations

import os
import tempfile
from priorsight.sources.tables import read_csv_source
from tests.compare import normalized_rows, spark_rows


def _rows(df):
    return normalized_rows(spark_rows(df))


def test_csv_source_keeps_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up provider rows: CRLF line ends, a quoted comma, an empty field.
    text = (
        "provider_npi,provider_name,specialty,state,organization\r\n"
        'NPI0000000001,Dr. Ana Núñez,Orthopedics,TX,"Group, West"\r\n'
        "NPI0000000002,Bo Li,Cardiology,,\r\n"
    )
    with open(os.path.join(folder, "providers.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    procedures = "procedure_code,description,specialty,high_denial\r\n00731,Knee scope,Orthopedics,True\r\n"
    with open(os.path.join(folder, "procedures.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(procedures)
    prov = {r.provider_npi: r for r in read_csv_source(spark, os.path.join(folder, "providers.csv"), "providers").collect()}
    assert prov["NPI0000000001"].organization == "Group, West"
    assert prov["NPI0000000002"].state is None
    proc = read_csv_source(spark, os.path.join(folder, "procedures.csv"), "procedures").first()
    assert proc.procedure_code == "00731" and proc.high_denial is True
