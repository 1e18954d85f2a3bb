from yardstar.cli import main

main()
