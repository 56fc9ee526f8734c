"""Entry point for running corpus operators with `python -m pagetide.llm` or spark-submit."""

from pagetide.llm.cli import main

if __name__ == "__main__":
    main()
