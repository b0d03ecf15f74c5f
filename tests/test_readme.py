"""Tests that the README example runs as documented."""

import re
from pathlib import Path


def test_example_loads_valid_readings_and_dead_letters_invalid_ones(
    spark, tmp_path, capsys
):
    example = re.search(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    reading = (
        '{"meter": 1, "read_at": "2025-03-01 10:00:00", "kwh": 1.5, "region": " north"}'
    )
    lines = [
        reading,
        reading.replace("10:", "11:"),
        reading.replace("1.5", "-1"),
        reading[:-1],
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "readings.jsonl").write_text("\n".join(lines))

    exec(
        example[1]
        .replace("/lake", str(tmp_path))
        .replace("tg.build_session()", "given"),
        {"given": spark},
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.startswith("1 1 ")
        and "'TransformError': 1" in stdout
        and "'DecodingError': 1" in stdout
    )
