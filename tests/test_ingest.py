"""Decoding grid files on the executors: cropping, missing variables and bad files."""

from __future__ import annotations

import io
import os

import numpy as np

from gridcast.sources import ingest


def _write_grid(path: str, variables: dict[str, float]) -> None:
    lat, lon = np.meshgrid(np.array([41.9, 42.5, 43.0]), np.array([-81.2, -80.0, -79.0]), indexing="ij")
    arrays = {"lat": lat, "lon": lon}
    for name, base in variables.items():
        arrays[name] = np.full(lat.shape, base) + np.arange(lat.size).reshape(lat.shape)
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_ingest_crops_fills_and_skips(spark, tmp_path):
    root = str(tmp_path / "bucket")
    full = {"t2m": 280.0, "d2m": 270.0, "u10": 1.0, "v10": 2.0, "sp": 1e5, "orog": 100.0}
    _write_grid(f"{root}/urma2p5.20240101/urma2p5.t05z.2dvaranl_ndfd.grb2_wexp", full)
    _write_grid(f"{root}/urma2p5.20240101/urma2p5.t06z.2dvaranl_ndfd.grb2_wexp",
                {k: v for k, v in full.items() if k != "sp"})
    _write_grid(f"{root}/urma2p5.20240101/urma2p5.t07z.2dvaerr_ndfd.grb2_wexp", full)   # other product
    _write_grid(f"{root}/urma2p5.20240101/urma2p5.t25z.2dvaranl_ndfd.grb2_wexp", full)  # impossible hour
    # A made-up corrupt file: the bytes are not an archive.
    with open(f"{root}/urma2p5.20240101/urma2p5.t08z.2dvaranl_ndfd.grb2_wexp", "wb") as fh:
        fh.write(b"not a grid")
    rows = ingest.grid_ingest(spark, f"{root}/*/*").collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r["ts"].hour, []).append(r)
    assert sorted(by_hour) == [5, 6]
    assert all(len(v) == 4 for v in by_hour.values())          # 2 x 2 points inside the box
    assert all(r["sp"] is None for r in by_hour[6])
    assert all(r["sp"] is not None for r in by_hour[5])
    failed = ingest.ingest_report(ingest.decode_grid_files(ingest.list_grid_files(spark, f"{root}/*/*"))).collect()
    assert [os.path.basename(r["path"]) for r in failed] == ["urma2p5.t08z.2dvaranl_ndfd.grb2_wexp"]
