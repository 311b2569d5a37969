"""Run the command line with `python -m pulsehouse`."""

from pulsehouse.cli import main

if __name__ == "__main__":
    main()
