from tidyloom.cli import main

main()
