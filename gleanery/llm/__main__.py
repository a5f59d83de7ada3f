"""CLI entry point for the text queries: ``python -m gleanery.llm --help``."""

from gleanery import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
