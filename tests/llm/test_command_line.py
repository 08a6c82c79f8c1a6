from shelflift.cli import main
from shelflift.jobs import get_module_jobs
from shelflift.llm import queries


def test_every_operator_is_exposed_as_cli_command(spark, small_dir, tmp_path):
    jobs = get_module_jobs(queries)
    output_dir = str(tmp_path / "texts")
    assert len(jobs) == 10
    assert main(["html_extraction", small_dir, "--output", output_dir], jobs) == 0
    assert (
        spark.read.parquet(output_dir).count()
        == queries.read_table(spark, small_dir, "pages").count()
    )
