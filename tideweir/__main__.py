import sys

from tideweir.cli import main

sys.exit(main())
