from legwork.cli import main

raise SystemExit(main())
