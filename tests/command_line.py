"""Helpers for running CLI commands in tests."""

from pathlib import Path

from visitodds.cli import main


def run(command: str, **options) -> int:
    """Run a CLI command and return its exit code. Pass a list for a multi-value option, or an empty list for a flag."""
    arguments = [command]
    for name, value in options.items():
        arguments += [
            f"--{name.replace('_', '-')}",
            *map(str, value if isinstance(value, list) else [value]),
        ]
    return main(arguments)


def write_lines(path: Path, lines) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return path


def saved_model_paths(data_dir) -> dict:
    return {
        name: f"{data_dir}/{name}.parquet" for name in ("saved_state", "saved_weights")
    }


def log_paths(data_dir, period: str) -> dict:
    return {
        name: f"{data_dir}/{period}_{name}.parquet" for name in ("sessions", "hits")
    }
