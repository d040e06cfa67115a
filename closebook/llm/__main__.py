"""Entry point for ``python -m closebook.llm``."""

from closebook.llm.cli import main

if __name__ == "__main__":
    main()
