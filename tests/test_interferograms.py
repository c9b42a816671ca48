"""Phase blocks of a corpus against the same sums made in numpy from single pixels."""

from __future__ import annotations

import cmath
import math
from collections import defaultdict

from cornice.plans import jobs


def test_phase_blocks_equal_sums_of_their_pixels(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scene_of = {r.file_id: r.annotation_id for r in jobs._radar(spark, folder).grids.collect()}
    pixels = defaultdict(dict)
    for p in jobs.read_radar_grids(spark, folder).filter("component in ('int', 'cor')").toPandas().itertuples():
        part = pixels[scene_of[p.file_id], p.row_no, p.col_no]
        part["cor" if p.component == "cor" else p.band] = p.value
        part["place"] = p.lon, p.lat
        if p.component == "int":
            part["file_id"] = p.file_id
    blocks = defaultdict(list)
    for (_, row, col), part in pixels.items():
        if {1, 2, "cor"} <= set(part) and not any(math.isnan(part[name]) for name in (1, 2, "cor")) and (part[1] or part[2]):
            blocks[part["file_id"], row // 8, col // 8].append((complex(part[1], part[2]), part["cor"], *part["place"]))
    found = {(r.file_id, r.block_row, r.block_col): r for r in jobs.interferogram_phase(spark, folder).collect()}
    assert found.keys() == blocks.keys() and found
    for key, members in blocks.items():
        waves, *others = zip(*members)
        got = found[key]
        turn = cmath.phase(cmath.exp(1j * (got.phase - cmath.phase(sum(waves)))))
        assert got.n_pixels == len(members) and abs(turn) < 1e-6
        for value, values in zip((got.correlation, got.lon, got.lat), others):
            assert math.isclose(value, math.fsum(values) / len(values), rel_tol=1e-9)
