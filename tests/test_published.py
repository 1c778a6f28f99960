"""Readers of published files. The small files here are made up for the tests, damage included."""

from __future__ import annotations

import datetime as dt
import os

from voltframe.plans import features, prices, weather
from voltframe.sources import published


def write(folder: str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)
    return str(folder)


def test_damaged_price_files_cost_only_their_bad_lines(spark, tmp_path):
    header = "Año;Mes;Día;Hora;MaxES;MaxPT;MaxMO;MinES;MinPT;MinMO;MedioES;MedioPT;MedioMO;\n".encode("latin-1")
    files = {
        "marginalpdbc_A_20290105.1": b"MARGINALPDBC;\n2029;01;05;1;10.5;11.5;\n2029;01;05;2;",
        "precios_pibcic_A_20290105.1": b"x\n\n" + header + b"2029;1;5;1;9,5;;;7,5;;;8,5;;;\r\n\xff\xfe;;\n*\n",
        "marginalpdbc_B_20290105.1.csv": b"",
        "marginalpdbc_notes.txt": b"2029;01;05;1;1;1;\n",
        "other.csv": b"2029;01;05;1;1;1;\n",
    }
    folder = write(tmp_path, files)
    found = prices.ingest_price_folder(spark, folder).collect()
    assert [tuple(r) for r in found] == [("A", dt.date(2029, 1, 5), 1, 10.5, 11.5, 9.5, 7.5, 8.5)]
    lines = published.price_folder_lines(spark, folder).where("file_name LIKE 'precios%'").orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4, 5, 6] and lines[0]["file_name"].endswith(".1.csv")


def test_daily_feeds_need_only_the_carbon_file(spark, tmp_path):
    carbon = '﻿"Date","Price","Open","High","Low","Vol.","Change %"\n"01/03/2029","64.26","65","66","64","26.90K","-1.5%"\n"01/02/2029","","","","","",""\n'
    folder = write(tmp_path, {"A Yearly Futures Historical Data.csv": carbon.encode()})
    rows = lambda: {tuple(r) for r in features.ingest_daily_feed_files(spark, folder).collect()}
    second, third = dt.date(2029, 1, 2), dt.date(2029, 1, 3)
    assert rows() == {(second, *[None] * 5), (third, 64.26, *[None] * 4)}
    gas = b'Trading Day ,Product,Delivery Zone,Gas type,"Price\n[EUR/MWh]","Volume \n[MWh]"\n2029-01-03,GDAES_Th,ES,Gas,24.5,300\n2029-01-03,GWDES,ES,Gas,1,1\n'
    storage = b'"Status";"Gas Day Start";"Gas in storage (TWh)"\n"C";"2029-01-03";"31.5"\n'
    write(tmp_path, {"MIBGAS_Data_2029.csv": gas, "SPAIN_StorageData_x.csv": storage, "EU_StorageData_x.csv": storage.replace(b"31.5", b"900")})
    assert rows() == {(second, *[None] * 5), (third, 64.26, 24.5, 300.0, 31.5, 900.0)}
    assert features.ingest_daily_feed_files(spark, write(f"{tmp_path}/none", {"x.txt": b""})).count() == 0


def test_weather_folder_skips_months_and_unreadable_files(spark, tmp_path, monkeypatch):
    rows = b"valid_time,latitude,longitude,t2m,ssr,u10,v10,sp,tp\n2029-03-01 03:00:00,40,-3,280,,1,2,,\n2029-03-01 03:00:00,40,-3,280,,1,2,,\n"
    folder = write(
        f"{tmp_path}/in",
        {
            "2029/03/Campiña Baja (Sur)_2029-03.csv": rows,
            "2029/03/A%2FB%2B1 %25_2029-03.csv": rows,
            "2029/05/Alto_2029-05.csv.gz": b"not compressed",
            "2029/06/Alto_2029-06.csv": rows.replace(b"-03-", b"-06-"),
        },
    )
    out = f"{tmp_path}/out"
    monkeypatch.setattr(weather, "work_path", lambda *_: out)
    found = weather.ingest_weather_folder(spark, folder, dt.date(2029, 3, 15), dt.date(2029, 5, 2)).collect()
    assert {(r["location_name"], r["n_rows"], r["temperature"]) for r in found} == {("Campiña Baja (Sur)", 2, 280.0), ("A/B+1 %", 2, 280.0)}
    assert [r["month"] for r in spark.read.parquet(f"{out}/absent_months").collect()] == [dt.date(2029, 4, 1)]
    assert [r["month"] for r in spark.read.parquet(f"{out}/unreadable_files").collect()] == [dt.date(2029, 5, 1)]
