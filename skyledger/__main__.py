"""Entry point for `python -m skyledger` and for spark-submit."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
