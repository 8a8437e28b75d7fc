import sys

from martforge.cli import main

sys.exit(main())
