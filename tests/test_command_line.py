"""The command line builds the run configuration from its arguments."""

from __future__ import annotations

from refinery.__main__ import parse_args


def test_arguments_to_config():
    config = parse_args(
        ["--titles", "t", "--ratings", "r", "--silver", "s", "--gold", "g", "--reports", "p", "--format", "tsv",
         "--store-uri", "file:///d", "--store-format", "json", "--hot-keys", "4"]
    )
    assert (config.titles, config.ratings, config.silver_root, config.gold_path, config.reports_root) == ("t", "r", "s", "g", "p")
    assert config.bronze_format == "tsv" and config.hot_keys == 4 and config.genre_width is None
    assert config.documents.uri == "file:///d" and config.documents.format == "json"
    assert parse_args(["--titles", "t", "--ratings", "r", "--silver", "s", "--gold", "g", "--reports", "p"]).documents is None
