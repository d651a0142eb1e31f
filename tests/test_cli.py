import pytest

from ganttry.cli import COMMANDS, main
from ganttry.sources.releases import get_latest_release
from ganttry.streaming.requests import answers
from tests.support import rows, write_files


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_options_are_passed_to_job(spark, tmp_path, output):
    sheet = "regions\tText\nNorth\tCrane delay again.\nSouth\tFlood risk.\n".encode(
        "utf-16"
    )
    input_dir = write_files(tmp_path / "in", {"register.txt": sheet})
    main(
        [
            "word-graph",
            input_dir,
            "Text",
            output,
            "--areas",
            "North",
            "--min-degree",
            "1",
        ]
    )
    assert rows(get_latest_release(spark, output).table("edges")) == [
        ("North", "crane", "delay", 1, 2)
    ]


def test_search_prints_most_similar_sentence(odd_folder, capsys):
    main(["search", f"{odd_folder}/risks.parquet", "atoll lagoon"])
    assert "lagoon atoll." in capsys.readouterr().out


def test_trained_model_scores_requests(spark, odd_folder, tmp_path, output):
    column_args = [
        "--categories",
        "risk_category",
        "--texts",
        "risk_description",
        "--numbers",
    ]
    model_args = ["--method", "KR", "--encoder", f"{odd_folder}/lexicon.parquet"]
    main(["train", f"{odd_folder}/risks.parquet", output, *column_args, *model_args])
    request = (
        r'{"request_id":1,"payload":"{\"data\":\"Design\",\"nlpData\":\"crane\"}"}'
    )
    requests_dir = write_files(tmp_path / "requests", {"1.json": request})
    main(["answer", f"{output}/model", requests_dir, f"{output}/answers"])
    assert 1 < answers(spark, f"{output}/answers").first().score < 10
