from gridcarbon.cli import main

raise SystemExit(main())
