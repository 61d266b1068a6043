"""Plain-Python model of webhook decoding, used as the brute-force side of
the ingest tests (reads the same Parquet tables with pyarrow)."""

import base64
import binascii
import json
import os

import pyarrow.parquet as pq


def decode(payload):
    text = None
    try:
        raw = base64.b64decode(payload, validate=True)
        s = raw.decode("utf-8")
        json.loads(s)
        text = s
    except (binascii.Error, ValueError, UnicodeDecodeError):
        pass
    if text is None:
        try:
            json.loads(payload)
            text = payload
        except ValueError:
            return None
    obj = json.loads(text)
    if isinstance(obj, dict) and list(obj.keys()) == ["payload"]:
        obj = obj["payload"]
    return obj


def deliveries(base_dir):
    rows = pq.read_table(os.path.join(base_dir, "webhook_events.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["delivery_id"], r)
    out = []
    for r in seen.values():
        out.append(dict(r, obj=decode(r["payload"])))
    return out


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
        return int(v.strip())
    return None


def elements(base_dir, types=("newMatches", "matchResults")):
    out = []
    for d in deliveries(base_dir):
        if d["type"] not in types or not isinstance(d["obj"], list):
            continue
        for pos, e in enumerate(d["obj"]):
            if not isinstance(e, dict):
                continue
            b = e.get("bashoId")
            basho = str(b).strip() if b is not None else None
            row = dict(delivery_id=d["delivery_id"], received_at=d["received_at"], type=d["type"], pos=pos,
                       basho_id=basho, division=e.get("division"), day=_num(e.get("day")),
                       match_no=_num(e.get("matchNo")), east_id=_num(e.get("eastId")), west_id=_num(e.get("westId")),
                       east_shikona=e.get("eastShikona"), east_rank=e.get("eastRank"),
                       west_shikona=e.get("westShikona"), west_rank=e.get("westRank"),
                       kimarite=e.get("kimarite"), winner_id=_num(e.get("winnerId")), element_id=e.get("id"))
            if None in (row["basho_id"], row["day"], row["match_no"], row["east_id"], row["west_id"]):
                continue
            out.append(row)
    return out


def text_id(r):
    return f"{r['basho_id']}{r['day']}{r['match_no']}{r['east_id']}{r['west_id']}"
