"""CLI entry point for ``python -m tillwatch.llm`` and ``spark-submit``."""

from tillwatch.llm.cli import main

if __name__ == "__main__":
    main()
