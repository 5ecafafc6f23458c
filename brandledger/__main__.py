"""Entry point for `python -m brandledger` and for spark-submit."""

from brandledger.cli import main

if __name__ == "__main__":
    main()
