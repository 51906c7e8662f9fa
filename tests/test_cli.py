"""End-to-end tests for the command-line interface."""

import json

import pytest
from driftdock.cli import parse_arguments
from driftdock.reports.written import outcomes

ENVIRONMENT = {
    "DRIFTDOCK_SOURCE": "source from environment",
    "DRIFTDOCK_DATASET": "dataset from environment",
    "DRIFTDOCK_DEAD_LETTERS": "letters from environment",
}


def test_only_non_empty_arguments_override_environment():
    options = parse_arguments(
        ["batch", "b", "--dead-letters=given", "--dataset="], ENVIRONMENT
    )
    assert options.dead_letters == "given"
    assert options.dataset == "dataset from environment"
    assert options.source == "source from environment"


def test_missing_path_error_names_option_and_env_var(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["stream"], ENVIRONMENT)
    assert "give --checkpoint or set DRIFTDOCK_CHECKPOINT" in capsys.readouterr().err
