"""Jobs whose result plain SQL cannot state, checked against straightforward
Python over the same small tables."""

import base64
import csv
import hashlib
import io
import json
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from sluice.plans import accounts


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


CLF = re.compile(r'^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$')


def _purchase_docs(folder):
    for r in table(folder, "bus_messages"):
        if r["topic"] != "purchase-events" or r["payload"] is None:
            continue
        try:
            yield r, json.loads(r["payload"].decode("utf-8"))
        except ValueError:
            continue


def _books(folder):
    for r in table(folder, "catalog_xml"):
        try:
            root = ET.fromstring(r["content"])
        except ET.ParseError:
            continue
        for b in root.findall("book"):
            yield r, b


def test_card_and_address_rules(spark, small):
    def luhn(s):
        total = 0
        for i, c in enumerate(reversed(s)):
            d = int(c) * (2 if i % 2 else 1)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    card = re.compile(r"4[0-9]{12}(?:[0-9]{3})?|5[1-5][0-9]{14}|3[47][0-9]{13}|6011[0-9]{12}|65[0-9]{14}")
    want = {r["ACCOUNT_ID"]: bool(r["CARD_NUMBER"] and card.fullmatch(r["CARD_NUMBER"]) and luhn(r["CARD_NUMBER"]))
            for r in table(small, "db_accounts")}
    assert {r.ACCOUNT_ID: r.card_valid for r in accounts.validate_card_numbers(spark, small).collect()} == want
    email = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}", re.ASCII)
    got = {r.ACCOUNT_ID: r.email_ok for r in accounts.validate_addresses(spark, small).collect()}
    assert got == {r["ACCOUNT_ID"]: bool(r["EMAIL"] and email.fullmatch(r["EMAIL"])) for r in table(small, "db_accounts")}


def test_tokens_encodings_and_pii(spark, small):
    rows = {r["ACCOUNT_ID"]: r for r in table(small, "db_accounts")}
    for r in accounts.tokenize_text(spark, small).collect():
        notes = rows[r.ACCOUNT_ID]["NOTES"]
        assert list(r.tokens) == ([] if notes is None else notes.split(" "))
    for r in accounts.recode_columns(spark, small).collect():
        src = rows[r.ACCOUNT_ID]
        assert r.NOTES == (None if src["NOTES"] is None else base64.b64encode(src["NOTES"].encode()).decode())
        assert r.NAME == (None if src["NAME"] is None else base64.b32encode(src["NAME"].encode()).decode())
        assert r.AVATAR == (None if src["AVATAR"] is None else src["AVATAR"].hex())
    for r in accounts.pii_extract(spark, small).collect():
        e = rows[r.ACCOUNT_ID]["EMAIL"]
        assert r.email_sha256 == (None if e is None else hashlib.sha256(e.strip(" ").lower().encode()).hexdigest())
